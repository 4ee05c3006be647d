"""Tokenise documents and pack them into training sequences of a fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import ranges, text_blocks
from trafficprep.session import stage

#: Texts are tokenised in blocks of about so many bytes.
TOKEN_BLOCK_BYTES = 2 << 20
#: Of a block, about so many bytes are split into words at once, which takes some 20 times their memory.
SPLIT_BYTES = 1 << 19
#: Distinct words whose ids a task keeps at once.
WORDS_KEPT = 600_000
#: New words that go through the tokenizer at once; its results take far more memory than their ids.
WORDS_AT_ONCE = 10_000

#: Kinds of bytes; apostrophes and bytes beyond ASCII are of no kind.
LETTER, DIGIT, MARK = 1, 2, 3
KINDS = np.zeros(256, np.uint8)
KINDS[:128] = MARK
KINDS[65:91] = KINDS[97:123] = LETTER
KINDS[48:58] = DIGIT
KINDS[[10, 32, 39]] = 0
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_PIECES = "piece int, start long, length long, ids_crc32 long"


def _word_ids(tokenizer, words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """How many ids each word has, and the ids end to end, for some of the words at a time."""
    for first in range(0, len(words), WORDS_AT_ONCE):
        lists = [e.ids for e in tokenizer.encode_batch_fast(words[first : first + WORDS_AT_ONCE], add_special_tokens=False)]
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        yield sizes, np.fromiter(chain.from_iterable(lists), np.uint32, int(sizes.sum()))


class WordEncoder:
    """Token ids of texts for a lower-case tokenizer that splits at white space.

    The tokenizer must also part letters, digits and punctuation (contractions aside), so
    that each such word can go through it alone. A word is encoded once, and texts are put
    together from the ids of their words.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._letters = Tokenizer(self._tokenizer.model)
        self._special = [t.content.encode() for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._starts, self._sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    def _learn(self, words: list[str]) -> None:
        # ASCII letters need no normalising or splitting, which take most of the time.
        plain = [w for w in words if w.isascii() and w.isalpha() and w.islower()]
        known = set(plain)
        words = plain + [w for w in words if w not in known]
        parts = [*_word_ids(self._letters, plain), *_word_ids(self._tokenizer, words[len(plain) :])]
        sizes = np.concatenate([s for s, _ in parts])
        self._index.update(zip(words, range(len(self._index), len(self._index) + len(words))))
        self._starts = np.append(self._starts, len(self._ids) + np.cumsum(sizes) - sizes)
        self._sizes = np.append(self._sizes, sizes)
        self._ids = np.concatenate([self._ids, *[i for _, i in parts]])

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """The words of all texts, and the number of words before each text."""
        filled = (data != 32) & (data != 10)
        starts = filled.copy()
        starts[1:] &= ~filled[:-1]
        raw = data.tobytes()
        if not any(token in raw for token in self._special):
            kind = KINDS[data]
            digit, mark = kind == DIGIT, kind == MARK
            cut = digit.copy()
            cut[1:] |= digit[:-1] | (mark[1:] & (kind[:-1] == LETTER))
            # After a letter of Latin-1, which takes two bytes
            cut[2:] |= mark[2:] & (data[:-2] == 0xC3) & (data[1:-1] >= 0x80) & (data[1:-1] != 0x97) & (data[1:-1] != 0xB7)
            starts |= cut & filled
            data = LOWER[data]
        begins = offsets[:-1][np.diff(offsets) > 0]
        starts[begins] = filled[begins]
        first = np.flatnonzero(starts)
        ends = np.append(np.cumsum(filled)[first] - 1, np.count_nonzero(filled)).astype(np.int32)
        words = pa.StringArray.from_buffers(len(first), pa.py_buffer(ends), pa.py_buffer(data[filled]))
        return words, np.searchsorted(first, offsets)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the offsets of each text in them."""
        cuts = np.unique(np.append(np.searchsorted(offsets, np.arange(0, len(data), SPLIT_BYTES)), [0, len(offsets) - 1]))
        split = [self._words(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in zip(cuts[:-1], cuts[1:])]
        coded = pa.concat_arrays([words for words, _ in split]).dictionary_encode()
        bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(before) for _, before in split]))))
        distinct = coded.dictionary.to_pylist()
        if len(self._index) > WORDS_KEPT:
            self._forget()
        if new := [w for w in distinct if w not in self._index]:
            self._learn(new)
        at = np.fromiter(map(self._index.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        sizes = self._sizes[at]
        return self._ids[ranges(self._starts[at], sizes)], np.concatenate(([0], np.cumsum(sizes)))[bounds]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that it keeps its words."""
    return WordEncoder(tokenizer_json)


def token_pieces(
    docs: DataFrame, tokenizer_json: str, capacity: int, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole texts and cut those longer than ``capacity`` into pieces of that length.

    Every text is followed by ``end_id``, so a null or empty one is a piece of one token.
    Returns ``id, piece, start, length, ids_crc32``: the piece's number, the text's tokens
    before it, its tokens, and the checksum of its ids as little-endian 32-bit numbers.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for row, _stop, data, offsets in text_blocks(batch.column(1), TOKEN_BLOCK_BYTES):
                yield _cut(batch.column(0), row, *encoder.encode(data, offsets), capacity, end_id)

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, {_PIECES}")


def _cut(names: pa.Array, row: int, ids: np.ndarray, offsets: np.ndarray, capacity: int, end_id: int) -> pa.RecordBatch:
    ids, offsets = np.insert(ids, offsets[1:], end_id).astype("<u4"), offsets + np.arange(len(offsets))
    total = np.diff(offsets)
    pieces = -(-total // capacity)
    piece = ranges(np.zeros(len(pieces), np.int64), pieces)
    owner = np.repeat(np.arange(len(pieces)), pieces)
    start = piece * capacity
    length = np.minimum(capacity, total[owner] - start)
    body, first = memoryview(ids.tobytes()), offsets[owner] + start
    checks = [zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(first.tolist(), (first + length).tolist())]
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(owner + row)), pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(checks, pa.int64())],
        ["id", "piece", "start", "length", "ids_crc32"],
    )


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that these lengths need, from dual feasible functions.

    Each function maps lengths so that whatever fits one bin still sums to one bin at most;
    the mapped total then bounds the bins. Besides the lengths themselves, these let items
    over ``capacity - k`` count as whole bins and those under k as nothing, for each k.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(0, capacity // 2 + 1)
    large = number[-1] - number[capacity - k]
    middle = total[capacity - k] - np.where(k > 0, total[np.maximum(k - 1, 0)], 0)
    return int(np.max(large + -(-middle // capacity)))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Put each length, longest first, into the fullest bin that still has room.

    Returns each item's bin and its place there, and the free room of each bin.
    """
    bins, places = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, free = 0, []  # rooms: bit r is set while some bin has r tokens free
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        bins[item], places[item] = target, capacity - room
        free[target] = left = room - length
        if left:
            by_room[left].append(target)
            rooms |= 1 << left
    return bins, places, np.array(free, np.int64)


def _pack_group(capacity: int, last: bool):
    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        bins, places, free = best_fit_decreasing(lengths, capacity)
        spare = len(free) - fewest_bins(lengths, capacity)
        # Beyond the certified count, and for the room that even certified bins leave, the
        # emptiest bins go back; their documents meet those of other groups.
        emptiest = np.argsort(-free, kind="stable")[: 2 * spare + 1]
        opened = np.zeros(len(free), bool)
        opened[emptiest[free[emptiest] > capacity // 64]] = not last
        rows["bin"], rows["offset"], rows["open"] = bins, places, opened[bins]
        return rows

    return run


def pack_pieces(pieces: DataFrame, capacity: int, group_rows: int = 2000, rounds: int = 4) -> DataFrame:
    """Pack token pieces into sequences of at most ``capacity`` tokens, in as few as it can.

    Pieces are dealt into groups of about ``group_rows`` (an eighth of that in later rounds,
    which handle leftovers only) and packed there by best-fit decreasing. A lower bound from dual feasible functions certifies each group's count.
    Groups with gaps release their emptiest sequences, whose pieces are dealt anew and packed
    together, until the last round or until one group holds them all.

    Returns the rows of ``pieces`` (``id, piece, start, length, ids_crc32``) with
    ``sequence_id`` and ``offset``. Sequences have no gaps between their pieces.
    """
    packed = None
    columns = pieces.columns
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    todo, n_rows = pieces, pieces.count()
    for step in range(rounds):
        groups = max(1, -(-n_rows // (group_rows // 8 if step else group_rows)))
        last = groups == 1 or step == rounds - 1
        dealt = todo.withColumn("team", F.pmod(F.xxhash64(F.lit(step), "id", "piece", "start"), F.lit(groups)).cast("int"))
        done = stage(
            dealt.groupBy("team").applyInPandas(
                _pack_group(capacity, last), f"{schema}, team int, bin long, offset long, open boolean"
            ),
            "packed-pieces",
        )
        number = F.lit(step).cast("long") * (1 << 60) + F.col("team").cast("long") * (1 << 24) + F.col("bin")
        kept = done.where("not open").select(*columns, number.alias("sequence_id"), "offset")
        packed = kept if packed is None else packed.unionByName(kept)
        todo = done.where("open").select(*columns)
        if last or not (n_rows := todo.count()):
            break
    return packed


def pack_documents(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise all documents and pack them into sequences; see the two steps above.

    An empty table gives an empty result. Rows that share an id are packed like any others.
    """
    pieces = stage(token_pieces(docs, tokenizer_json, capacity, end_id, id_col, text_col), "token-pieces")
    return pack_pieces(pieces, capacity)
