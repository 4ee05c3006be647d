"""Pack documents into training sequences without changing their order.

The tokens of neighbouring documents form one stream, which is cut into sequences of at most
``capacity`` tokens.  Cuts between documents are free, cuts between sentences cost a little,
and cuts inside a sentence more.  A sequence is padded to the capacity unless its length is a
power of two, so padding costs tokens too.  Dynamic programming over the possible cuts finds the
cheapest division; the best beginning of each sequence comes from a monotone queue.

A task divides its documents in blocks that fit its memory, each by itself.  Nothing is shuffled,
and a lost task repeats its own blocks only.
"""

from __future__ import annotations

import json
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import text_blocks

#: Texts are tokenised and divided in blocks of about so many bytes.
BLOCK_BYTES = 4 << 20
#: What a cut costs between sentences and inside one, in tokens of padding.
SENTENCE_CUT, INNER_CUT = 8, 32
#: A sentence longer than this may be cut at every multiple of it.
INNER_STEP = 256

#: How the byte-level tokenizer splits a text into words.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_bytes(vocabulary: dict[str, int]) -> dict[bytes, int]:
    """The byte strings behind a byte-level vocabulary.

    It writes printable Latin-1 characters as they are, and the other bytes as the characters
    from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    shown = {chr(b): b for b in plain}
    shown |= {chr(0x100 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
    return {bytes(shown[c] for c in token): i for token, i in vocabulary.items()}


class ByteEncoder:
    """Token ids for a byte-level BPE tokenizer whose ids follow the order of its merges."""

    def __init__(self, tokenizer_json: str):
        import tiktoken
        from tokenizers import Tokenizer

        parts = json.loads(tokenizer_json)
        self._special = [token["content"] for token in parts["added_tokens"]]
        tokens = _token_bytes({t: i for t, i in parts["model"]["vocab"].items() if t not in self._special})
        self._fast = tiktoken.Encoding("words", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._whole = Tokenizer.from_str(tokenizer_json)
        size = max(tokens.values()) + 2 + len(self._special)
        self.ends_sentence, self.starts_apart = np.zeros(size, bool), np.zeros(size, bool)
        for token, i in tokens.items():
            self.ends_sentence[i] = b"\n" in token or token.rstrip().endswith((b".", b"!", b"?"))
            self.starts_apart[i] = token[:1].isspace()

    def encode(self, text: str) -> np.ndarray:
        if any(token in text for token in self._special):
            return np.array(self._whole.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self._fast.encode_ordinary(text), np.uint32)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ByteEncoder:
    return ByteEncoder(tokenizer_json)


def possible_cuts(ids: np.ndarray, bounds: np.ndarray, encoder: ByteEncoder, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of tokens may be cut, and what each cut costs.

    ``bounds`` are the ends of its documents, from 0 on.  No two cuts are further apart than the
    capacity.  Every place near the end is one, so that the last tokens can fill sequences whose
    lengths are powers of two.
    """
    n = len(ids)
    costs = np.full(n + 1, -1, np.int64)
    costs[max(0, n - capacity) :] = INNER_CUT
    ends = np.flatnonzero(encoder.ends_sentence[ids[:-1]] & encoder.starts_apart[ids[1:]]) + 1
    stops = np.union1d(ends, bounds)
    for i in np.flatnonzero(np.diff(stops) > INNER_STEP).tolist():
        costs[stops[i] + INNER_STEP : stops[i + 1] : INNER_STEP] = INNER_CUT
    costs[ends] = SENTENCE_CUT
    costs[bounds] = 0
    places = np.flatnonzero(costs >= 0)
    return places, costs[places]


def padding(length: int, capacity: int) -> int:
    """Tokens that fill up a sequence; none if its length is a power of two."""
    return 0 if length & (length - 1) == 0 else capacity - length


def cheapest_division(places: np.ndarray, costs: np.ndarray, capacity: int) -> np.ndarray:
    """The cuts, first and last place included, with the least sum of padding and cut costs.

    ``best[j]`` is the least cost up to place j.  A sequence from i to j is padded by
    ``capacity - (places[j] - places[i])`` tokens, so the i with the least ``best[i] + places[i]``
    within reach is its best beginning.  A queue keeps those that can still become the least.
    Beginnings that give a power of two as length are looked at one by one.
    """
    at, cost = places.tolist(), costs.tolist()
    exact: list[list[int]] = [[] for _ in at]
    length = 1
    while length <= capacity:
        found = np.searchsorted(places, places - length)
        for j in np.flatnonzero(places[found] == places - length).tolist():
            exact[j].append(int(found[j]))
        length *= 2
    best, before = [0] * len(at), [0] * len(at)
    queue: deque[tuple[int, int]] = deque([(at[0], 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - capacity:
            queue.popleft()
        least, start = queue[0]
        least += capacity - at[j]
        for i in exact[j]:
            if best[i] < least:
                least, start = best[i], i
        best[j], before[j] = least + cost[j], start
        value = best[j] + at[j]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(before[cuts[-1]])
    return places[cuts[::-1]]


def _pieces(names: pa.Array, ids: np.ndarray, bounds: np.ndarray, cuts: np.ndarray, first_sequence: int) -> pa.RecordBatch:
    edges = np.union1d(bounds, cuts)
    starts, lengths = edges[:-1], np.diff(edges)
    owner = np.searchsorted(bounds, starts, "right") - 1
    window = np.searchsorted(cuts, starts, "right") - 1
    body = memoryview(ids.astype("<u4").tobytes())
    checks = [zlib.crc32(body[4 * a : 4 * b]) for a, b in zip(edges[:-1].tolist(), edges[1:].tolist())]
    columns = {
        "start": starts - bounds[owner],
        "length": lengths,
        "ids_crc32": np.array(checks, np.int64),
        "doc_tokens": np.diff(bounds)[owner],
        "sequence_id": first_sequence + window,
        "offset": starts - cuts[window],
    }
    arrays = [names.take(pa.array(owner)), *(pa.array(values) for values in columns.values())]
    return pa.RecordBatch.from_arrays(arrays, ["id", *columns])


def pack_in_order(
    docs: DataFrame, tokenizer_json: str, capacity: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Tokenise whole documents and pack them, in the table's order, into sequences.

    ``capacity`` is a power of two, at least 256.  Every text is followed by ``end_id``, so a null or empty one is one
    token.  Returns a row per piece of a document that lies in one sequence: ``id, start`` (the
    document's tokens before it), ``length, ids_crc32`` (checksum of its ids as little-endian
    32-bit numbers), ``doc_tokens, sequence_id`` and ``offset``.  Rows that share an id are packed
    like any others; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = _encoder(tokenizer_json), TaskContext.get().partitionId() << 40
        for batch in batches:
            names, column = batch.columns
            for row, stop, _, _ in text_blocks(column, BLOCK_BYTES):
                found = []
                for text in column.slice(row, stop - row):
                    found += [encoder.encode(text.as_py() or ""), np.array([end_id], np.uint32)]
                bounds = np.concatenate(([0], np.cumsum([len(part) for part in found])))[::2]
                ids = np.concatenate(found)
                cuts = cheapest_division(*possible_cuts(ids, bounds, encoder, capacity), capacity)
                yield _pieces(names.slice(row, stop - row), ids, bounds, cuts, sequence)
                sequence += len(cuts)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(
        run, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    )
