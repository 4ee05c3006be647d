"""Score texts for toxicity by how well two zstandard dictionaries compress their windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.bytetext import ranges, text_blocks
from trafficprep.llm.quality import isotonic
from trafficprep.session import stage

#: Bytes of a window, and from one window's start to the next, so that a word lies whole in one.
WINDOW = 64
STEP = 52
#: Bytes of the dictionary of ordinary text, and of each sample passage that it is trained on.
ORDINARY_BYTES = 16384
PASSAGE = 2000
#: Bytes of the dictionary of toxic text, and of the segments that training puts together.
TOXIC_BYTES = 2048
SEGMENT = 16
#: Bytes that are looked up together to tell whether ordinary texts have a passage as well.
GRAM = 8
#: Grams tell if so many toxic texts have them (fewer, by a share, where few are labelled), and
#: so many times the share of other texts.
LEAST_TEXTS = 12
LEAST_SHARE = 0.04
LEAST_LIFT = 50

FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
FOLDED[[9, 10, 13]] = 32


def _grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The place, text and bytes (as one number) of every gram that lies in one text."""
    sizes = np.maximum(np.diff(offsets) - GRAM + 1, 0)
    at = ranges(offsets[:-1], sizes)
    if not len(at):
        return at, at, at
    grams = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(FOLDED[data], GRAM)).view(np.int64).ravel()
    return at, np.repeat(np.arange(len(sizes)), sizes), grams[at]


def _among(grams: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which grams are in a sorted array."""
    if not len(known):
        return np.zeros(len(grams), bool)
    return known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams


def _count_texts(known: np.ndarray | None = None):
    """Per block of texts: how many have each gram, or each of the known ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _row, _stop, data, offsets in text_blocks(batch.column(0)):
                _, text, grams = _grams(data, offsets)
                if known is not None:
                    kept = _among(grams, known)
                    text, grams = text[kept], grams[kept]
                order = np.argsort(grams, kind="stable")  # texts stay in order
                text, grams = text[order], grams[order]
                fresh = np.ones(len(grams), bool)
                fresh[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
                found, n = np.unique(grams[fresh], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["gram", "n"])

    return run


def _passages(telling: np.ndarray):
    """The longest passages of each text that consist of telling grams."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _row, _stop, data, offsets in text_blocks(batch.column(0)):
                at, text, grams = _grams(data, offsets)
                hit = _among(grams, telling)
                at, text = at[hit], text[hit]
                fresh = np.ones(len(at), bool)
                fresh[1:] = (at[1:] > at[:-1] + GRAM) | (text[1:] != text[:-1])
                first = np.flatnonzero(fresh)
                last = np.append(first[1:], len(at)) - 1 if len(first) else first
                folded = FOLDED[data].tobytes()
                found = [folded[a : b + GRAM] for a, b in zip(at[first].tolist(), at[last].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["passage"])

    return run


def _toxic(labelled: DataFrame, passages: int) -> bytes:
    """A dictionary trained on what toxic texts share and ordinary ones lack, of any wording.

    Where there is no such passage, it is trained on toxic texts as they are.
    """
    texts = {label: labelled.where(F.col("label") == label).select("text").distinct() for label in (0, 1)}
    size = {label: max(texts[label].count(), 1) for label in texts}
    counts = "gram long, n long"
    shared = texts[1].mapInArrow(_count_texts(), counts).groupBy("gram").agg(F.sum("n").alias("n"))
    least = min(LEAST_TEXTS, max(2, LEAST_SHARE * size[1]))
    shared = shared.where(F.col("n") >= least).toPandas().sort_values("gram")
    grams = shared["gram"].to_numpy(np.int64)
    other = np.zeros(len(grams))
    if len(grams):
        found = texts[0].mapInArrow(_count_texts(grams), counts).groupBy("gram").agg(F.sum("n").alias("n")).toPandas()
        other[np.searchsorted(grams, found["gram"].to_numpy(np.int64))] = found["n"]
    telling = grams[shared["n"].to_numpy() / size[1] > LEAST_LIFT * (other + 1) / size[0]]
    if not len(telling):
        return _trained(labelled, 1, passages, TOXIC_BYTES)
    # Each counts once, so that a text with many near copies doesn't fill the dictionary.
    rows = texts[1].mapInArrow(_passages(telling), "passage binary").distinct().orderBy("passage").collect()
    return _train(TOXIC_BYTES, [b"\xff" + bytes(r.passage) for r in rows], k=SEGMENT, d=6)


def _train(size: int, samples: list[bytes], **parameters: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, **parameters).as_bytes()
    except zstandard.ZstdError:  # too few samples to train on
        return b"".join(samples)[-size:]


def _trained(labelled: DataFrame, label: int, passages: int, size: int) -> bytes:
    """A dictionary trained on one passage from anywhere in each of some texts of a label."""
    place = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE, F.lit(1))).cast("int") + 1
    texts = labelled.where(F.col("label") == label).select(F.substring("text", place, F.lit(PASSAGE)).alias("passage"))
    # Training depends on the order of its samples, which a shuffle may change from run to run.
    texts = texts.orderBy(F.xxhash64("passage"), "passage").limit(passages)
    raw = [FOLDED[np.frombuffer(r.passage.encode(), np.uint8)].tobytes() for r in texts.collect()]
    return _train(size, [t[i : i + 4 * WINDOW] for t in raw for i in range(0, len(t), 4 * WINDOW)])


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """A fast compressor that leaves literals as they are, so that lengths depend on matches."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17,
        hash_log=15,
        chain_log=15,
        search_log=3,
        min_match=5,
        target_length=1,
        strategy=zstandard.STRATEGY_FAST,
        write_content_size=0,
        write_checksum=0,
        write_dict_id=0,
    )
    data = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=data)


def _lengths(compressor: zstandard.ZstdCompressor, data: bytes, windows: np.ndarray) -> np.ndarray:
    packed = compressor.multi_compress_to_buffer(zstandard.BufferWithSegments(data, windows.tobytes()), threads=1)
    return np.fromiter((len(packed[i]) for i in range(len(packed))), np.int64, len(packed))


def _signals(ordinary: bytes, toxic: bytes):
    """Per text: bytes, beyond one a window, that the toxic dictionary saves, by length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Both end at the same distance from the window, so only matches make a difference.
        plain, marked = _compressor(ordinary + b"\xff" * len(toxic)), _compressor(ordinary + toxic)
        for batch in batches:
            for row, stop, data, offsets in text_blocks(batch.column(1)):
                sizes = np.diff(offsets)
                count = -(-sizes // STEP)
                text = np.repeat(np.arange(len(sizes)), count)
                starts = offsets[:-1][text] + STEP * ranges(np.zeros(len(sizes), np.int64), count)
                saved = np.zeros(len(sizes))
                if len(starts):
                    windows = np.stack((starts, np.minimum(WINDOW, offsets[1:][text] - starts)), 1).astype(np.uint64)
                    folded = FOLDED[data].tobytes()
                    gain = _lengths(plain, folded, windows) - _lengths(marked, folded, windows)
                    saved = np.bincount(text, np.maximum(gain - 1, 0), len(sizes))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, stop - row), pa.array(1000 * saved / (sizes + 200))], ["id", "signal"]
                )

    return run


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_texts: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Score every whole text by compression with dictionaries learned from labelled ones.

    1. One dictionary is trained on ordinary passages, another on passages that toxic texts
       share and ordinary ones lack. Both are learned from a sample of about ``most_texts``
       labelled texts, chosen by a hash of the id.
    2. Every text is cut into overlapping windows. Each is compressed with the first dictionary
       alone and with both; the bytes that the second saves, in proportion to the text, are the
       text's signal.
    3. Isotonic calibration over all labelled texts turns signals into probabilities.

    ``labels`` has ``id_col`` and a 0/1 label; null labels are ignored. Returns a row per row
    of ``docs``: ``id`` and ``score``, the probability of label 1. Null and empty texts have
    no signal. Without any labels every score is 0.5.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    known = labels.select(F.col(id_col).alias("id"), F.col(label).cast("int").alias("label")).where("label is not null")
    share = most_texts / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20))
    labelled = stage(texts.where("text is not null").join(chosen, "id").select("label", "text"), "labelled-texts")
    ordinary = _trained(labelled, 0, most_texts // 5, ORDINARY_BYTES)
    run = _signals(ordinary, _toxic(labelled, most_texts // 5) + b"\xff")
    signals = stage(texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, signal double"), "toxic-signals")
    histogram = (
        signals.join(known, "id")
        .groupBy(F.round("signal", 1).alias("signal"))
        .agg(F.sum("label").alias("ones"), F.count("*").alias("n"))
        .toPandas()
        .sort_values("signal")
    )
    x, p = np.zeros(1), np.full(1, 0.5)
    if len(histogram):
        x, p = isotonic(*(histogram[c].to_numpy(float) for c in ("signal", "ones", "n")))

    def calibrate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.interp(batch.column(1).to_numpy(), x, p)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], ["id", "score"])

    return signals.mapInArrow(calibrate, f"id {texts.schema['id'].dataType.simpleString()}, score double")
