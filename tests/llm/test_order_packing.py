"""Packing in order against the tokenizer and against an exhaustive search."""

import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from trafficprep.llm.order_packing import ByteEncoder, cheapest_division, pack_in_order, padding


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def check_packing(rows, texts, tokenizer_json, capacity):
    """Every token of every text lies in exactly one gapless place; returns the share of padding."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    by_id, by_sequence = {}, {}
    for r in rows:
        by_id.setdefault(r["id"], []).append(r)
        by_sequence.setdefault(r["sequence_id"], []).append(r)
    assert by_id.keys() == texts.keys()
    for name, pieces in by_id.items():
        ids = [*tokenizer.encode(texts[name] or "", add_special_tokens=False).ids, 1]
        at = 0
        for r in sorted(pieces, key=lambda r: r["start"]):
            part = np.array(ids[at : at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["doc_tokens"], r["ids_crc32"]) == (at, len(ids), zlib.crc32(part))
            at += r["length"]
        assert at == len(ids)
    padded = total = 0
    for pieces in by_sequence.values():
        at = 0
        for r in sorted(pieces, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert 0 < at <= capacity
        padded, total = padded + padding(at, capacity), total + at
    return padded / max(total, 1)


def test_whole_table_is_packed_with_little_padding(spark, odd, tokenizer_json):
    path = os.path.join(odd, "documents.parquet")
    rows = pq.read_table(path, columns=["doc_id", "text"]).to_pylist()
    texts = dict(enumerate(r["text"] for r in rows))
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, length string")
    assert check_packing(pack_in_order(docs, tokenizer_json).collect(), texts, tokenizer_json, 2048) < 0.01


def test_odd_texts(spark, tokenizer_json):
    texts = {
        "empty": "", "null": None, "end": "a <|endoftext|> b", "long word": "x" * 50_000, "spaces": " " * 9_000 + "\n\n\t z",
        "no stops": "word " * 20_000, "marks": "...?!" * 999, "wide": "é中\U0001f600́   " * 400, "it's": "We'll I'D 12³ ½",
    }
    docs = spark.createDataFrame(list(texts.items()), "name string, body string")
    got = pack_in_order(docs, tokenizer_json, 256, id_col="name", text_col="body").collect()
    assert check_packing(got, texts, tokenizer_json, 256) < 0.02
    assert pack_in_order(docs.limit(0), tokenizer_json, id_col="name", text_col="body").count() == 0


def test_ids_equal_the_tokenizer_on_random_strings(tokenizer_json):
    encoder, tokenizer = ByteEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    rng = random.Random(4)
    letters = "ab Z'tsre\n\t  .,!0159é中ß ‍\U0001f600_-<|>"
    for _ in range(3000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 40)))
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_division_is_the_cheapest():
    rng = random.Random(2)
    for _ in range(300):
        capacity = rng.choice([8, 16, 32])
        places = np.cumsum([0] + [rng.randint(1, capacity) for _ in range(rng.randint(1, 25))])
        costs = np.array([rng.choice([0, 1, 3, 9]) for _ in places])
        best = [0]
        for j in range(1, len(places)):
            sizes = [(i, int(places[j] - places[i])) for i in range(j)]
            best.append(int(costs[j]) + min(best[i] + padding(n, capacity) for i, n in sizes if n <= capacity))
        cuts = cheapest_division(places, costs, capacity)
        found = sum(padding(int(b - a), capacity) for a, b in zip(cuts, cuts[1:]))
        found += sum(int(costs[np.searchsorted(places, c)]) for c in cuts[1:])
        assert found == best[-1] and cuts[0] == 0 and cuts[-1] == places[-1]
