"""Corpus operators against brute force on small tables that the tests build."""

import random
import re
import textwrap
from collections import defaultdict

import numpy as np
import pytest

from corpus_pipeline import drop_benchmark_leaks
from trafficprep.llm import toxicity
from trafficprep.llm.components import connected_components
from trafficprep.llm.decontamination import find_benchmark_passages
from trafficprep.llm.licence_texts import LICENCES, common_licences
from trafficprep.llm.licences import match_licences
from trafficprep.llm.line_dedup import drop_repeated_lines
from trafficprep.llm.near_dedup import near_duplicates
from trafficprep.llm.packing import best_fit_decreasing, fewest_bins, pack_pieces
from trafficprep.llm.quality import isotonic, score_quality
from trafficprep.llm.revisits import resolve_revisits
from trafficprep.llm.substring_dedup import remove_repeated_strings
from trafficprep.llm.toxicity import score_toxicity
from trafficprep.llm.vector_dedup import link_similar_vectors

#: Columns that some operators use for their own results.
DOCS = "doc_id long, text string, id string, n_lines int, tile int"


def docs_table(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCS)


def words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def groups_of(pairs, nodes):
    """The least node that links lead to, for each node."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    pairs = [e for e in edges if None not in e]
    nodes = {n for e in pairs for n in e}
    assert found == groups_of(pairs, nodes)


def test_line_dedup_keeps_the_last_document_with_a_line(spark):
    common = "This notice appears below every page of the site"
    texts = [f"own {i}\n {common.upper() if i % 2 else common}\t\nend" for i in range(6)] + [None, "", "short\nshort", f"{common}\n{common}"]
    rows = {r.doc_id: r for r in drop_repeated_lines(docs_table(spark, texts), 40, 5).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].text == f"own {i}\nend" and rows[i].n_dropped == 1 for i in range(6))
    assert [rows[i].text for i in range(6, 10)] == ["", "", "short\nshort", f"{common}\n{common}"]


def test_benchmark_passages_match_a_plain_search(spark):
    rng = random.Random(1)
    items = {"a": words(rng, 30), "b": words(rng, 12), "c": "Only Three words", "d": None, "e": "..."}
    a = items["a"].split()
    texts = [words(rng, 50) for _ in range(5)]
    texts += [f"x {' '.join(a[3:14]).upper()}, y {items['b']}", f"he said: only, three words! {words(rng, 9)}", " ".join(a[:9]), None, ""]
    bench = spark.createDataFrame(list(items.items()), "item_id string, text string")

    def split(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    for row in find_benchmark_passages(docs_table(spark, texts), bench, 10).collect():
        own, hit, names = split(texts[row.id]), set(), set()
        for name, text in items.items():
            item = split(text)
            size = min(10, len(item))
            windows = {tuple(item[i : i + size]) for i in range(len(item) - size + 1)} if size else set()
            for i in range(len(own)):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    names.add(name)
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))


def test_short_benchmark_items_leave_no_document_out(spark, tmp_path):
    rng = random.Random(8)
    long = words(rng, 20)
    spark.createDataFrame([("a", long), ("b", "the"), ("c", "one of three")], "item_id string, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    texts = ["the one of three", f"x {long}", " ".join(long.split()[:9]), " ".join(long.split()[5:15]), None]
    kept = drop_benchmark_leaks(spark, docs_table(spark, texts), str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 4]


def test_near_duplicates_match_all_pairs(spark):
    rng = random.Random(2)
    texts = [None, "", " \n ", "one two", "One  two"]
    for _ in range(12):
        base = words(rng, 60).split()
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(60)] = "changed"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        own = re.findall(r"[^ \t-\r]+", (text or "").lower())
        sets.append({tuple(own[i : i + 3]) for i in range(max(1, len(own) - 2))} if own else set())
    pairs = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]) > 0]
    least = groups_of(pairs, range(len(texts)))
    for tile_rows in (4, 512):
        found = near_duplicates(docs_table(spark, texts), 3, 85, tile_rows).collect()
        assert {r.id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), least[i]) for i in least}


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_match_a_plain_count(spark, keep_first):
    rng = random.Random(3)
    passage = words(rng, 60)
    texts = [words(rng, 40) + passage[i:] + words(rng, 5) for i in range(4)] + [None, "", "ab" * 150, "ünï" + passage, passage]
    length, places = 100, defaultdict(list)
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((i, at))
    gone = defaultdict(set)
    for found in places.values():
        for i, at in (found[1:] if keep_first else found) if len(found) > 1 else []:
            gone[i] |= set(range(at, at + length))
    for row in remove_repeated_strings(docs_table(spark, texts), length, keep_first).collect():
        kept = bytes(b for at, b in enumerate(data[row.id]) if at not in gone[row.id])
        spans = sum(at - 1 not in gone[row.id] for at in gone[row.id])
        assert (row.n_bytes, row.n_removed, row.n_spans, bytes(row.kept)) == (len(data[row.id]), len(gone[row.id]), spans, kept)


@pytest.mark.parametrize("keep_first", [True, False])
def test_repeated_strings_of_rows_that_share_an_id(spark, keep_first):
    rng = random.Random(9)
    passage, *own = (words(rng, 60) for _ in range(4))
    rows = [(1, passage), (1, own[0] + passage), (1, passage), (1, own[1]), (None, passage), (None, own[2])]
    found = remove_repeated_strings(spark.createDataFrame(rows, "doc_id long, text string"), 100, keep_first).collect()
    first = passage if keep_first else ""
    expected = [(1, ""), (1, own[0]), (1, ""), (1, own[1]), (None, first), (None, own[2])]
    assert sorted((str(r.id), bytes(r.kept).decode()) for r in found) == sorted((str(i), t) for i, t in expected)


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    rows = []
    for label in (1, 2, None):
        for base in rng.normal(size=(6, 16)):
            rows += [((base + rng.normal(size=16) * 0.15 * k).tolist(), label) for k in range(5)]
    rows += [(rows[0][0], 1), (None, 1), ([0.0] * 16, 1), ([float("nan")] * 16, 1), ([None] * 16, 1), ([], 1), ([1.0, 2.0], 1)]
    table = spark.createDataFrame([(i, v, label) for i, (v, label) in enumerate(rows)], "vec_id long, embedding array<double>, label int")
    pairs = []
    for i, (v, a) in enumerate(rows[:91]):
        for j, (w, b) in enumerate(rows[:i]):
            if a is not None and a == b and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.93:
                pairs.append((i, j))
    least = groups_of(pairs, range(len(rows)))
    count = np.bincount(np.array(pairs).ravel(), minlength=len(rows))
    for tile_rows in (8, 4096):
        found = link_similar_vectors(table, 0.93, tile_rows).collect()
        assert {r.id: (r.n_links, r.component_id) for r in found} == {i: (count[i], least[i]) for i in least}


def test_packing_fills_sequences_without_gaps(spark):
    rng = random.Random(5)
    lengths = [rng.choice([1, 30, 64, 33, 31, 17]) for _ in range(700)]
    table = spark.createDataFrame([(i, 0, 0, n, 7) for i, n in enumerate(lengths)], "id long, piece int, start long, length long, ids_crc32 long")
    bins = defaultdict(list)
    for row in pack_pieces(table, 64, group_rows=100).collect():
        bins[row.sequence_id].append((row.offset, row.length))
    assert sorted(n for b in bins.values() for _, n in b) == sorted(lengths)
    for found in bins.values():
        found.sort()
        assert [at for at, _ in found] == [sum(n for _, n in found[:k]) for k in range(len(found))]
        assert sum(n for _, n in found) <= 64
    assert len(bins) <= 1.05 * fewest_bins(np.array(lengths), 64)
    assert len(best_fit_decreasing(np.array([40, 40, 40]), 64)[2]) == fewest_bins(np.array([40, 40, 40]), 64) == 3


def test_licences_ignore_case_punctuation_notices_and_spelling(spark):
    known = spark.createDataFrame([("A", "Copyright X\nYou may use this licence, as is."), ("B", "Other terms")], "licence string, text string")
    texts = ["(c) 2020 Me\nyou MAY use this -- license as is", "You may not use this licence as is", None, "", "Copyright me", "other terms"]
    found = {r.id: r.licence for r in match_licences(docs_table(spark, texts), known).collect()}
    assert found == {0: "A", 1: None, 2: None, 3: None, 4: None, 5: "B"}


def test_licences_match_however_their_lines_wrap(spark):
    terms = {
        "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "BSD": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer.\n\nIN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT DAMAGES.",
        "Apache": "You may reproduce the Work provided that You meet the following conditions:\n\n(b) You must cause any modified "
        "files to carry prominent notices; and\n\n(c) You must retain, in the Source form, all copyright, patent and trademark notices.",
    }
    known = spark.createDataFrame(list(terms.items()), "licence string, text string")
    heads = ["", "Copyright (c) 2020 The Authors\nAll rights reserved.\n\n", "(c) The Authors\n\n", "Copyright The Authors\n\n© Others\n"]
    texts, names = [], []
    for name, text in terms.items():
        for width in range(20, 100):
            body = "\n\n".join(textwrap.fill(p, width) for p in text.split("\n\n"))
            texts.append(heads[width % 4] + body)
            names.append(name)
    texts.append("Copyright (c) 2020 The Authors\n" * 50_000 + terms["ISC"])
    names.append("ISC")
    texts.append(terms["Apache"].replace("retain, in the Source form,", "remove"))
    found = {r.id: r.licence for r in match_licences(docs_table(spark, texts), known).collect()}
    assert [found[i] for i in range(len(texts))] == [*names, None]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [
        (1, "http://A.org:80", 10, 200, {"ETag": '"x"', "Content-Type": "text/html", "Date": "10"}),
        (2, "http://a.org/#top", 20, 200, {"ETag": '"y"', "etag": '"z"'}),
        (3, "http://a.org/", 15, 304, {"etag": 'W/"x"', "date": "15", "content-type": "none"}),
        (4, "http://a.org/", 20, 304, {"etag": '"x"'}),
        (5, "http://a.org/", 5, 304, {"etag": '"x"'}),
        (6, None, 30, 304, None),
        (7, "http://b.org/", 1, 200, None),
        (8, "http://b.org/", 2, 304, None),
        (9, "http://a.org/", None, 304, {"etag": '"y"'}),
    ]
    rows += [(100 + i, "http://hot.org/", 100 + i, 304 if i else 200, {"etag": "e"}) for i in range(300)]
    table = spark.createDataFrame(rows, "record_id long, url string, captured long, status int, headers map<string,string>")
    found = {r.id: r for r in resolve_revisits(table).collect()}
    assert {i: (found[i].outcome, found[i].response_id) for i in (3, 4, 5, 6, 8, 9)} == {
        3: ("resolved", 1),
        4: ("validators differ", None),
        5: ("no earlier response", None),
        6: ("no earlier response", None),
        8: ("resolved", 7),
        9: ("no earlier response", None),
    }
    assert found[3].headers == {"etag": 'W/"x"', "content-type": "text/html", "date": "15"}
    assert all(found[100 + i].response_id == 100 for i in range(1, 300))


def test_classifiers_on_held_out_texts(spark):
    """The texts and their insults are made up for the test."""
    rng = random.Random(6)
    texts, toxic, good = [None, ""], [0, 0], [0, 0]
    for i in range(400):
        own = words(rng, rng.randrange(30, 120), 3000).split()
        if i % 4 == 0:
            for _ in range(5):
                own.insert(rng.randrange(len(own)), rng.choice(["numskull", "dimwit", "nitwits"]))
        junk = i % 3 == 0
        texts.append("|".join(own[:20]) * 2 + "!!" if junk else " ".join(own))
        toxic.append(int(i % 4 == 0 and not junk))
        good.append(int(not junk))
    docs = docs_table(spark, texts)
    labels = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(toxic, good)) if i % 3], "doc_id long, toxic int, quality int")
    for score, label in ((score_toxicity, toxic), (score_quality, good)):
        scores = {r.id: r.score for r in score(docs, labels).collect()}
        assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
        held = [i for i in range(2, len(texts)) if i % 3 == 0]
        assert np.mean([(scores[i] >= 0.5) == label[i] for i in held]) > 0.9
        blind = score(docs, labels.limit(0)).collect()
        assert {r.score for r in blind} == {0.5}


def test_toxic_phrases_and_short_words_are_found(spark):
    """The texts and their insults are made up for the test; each word of the phrase is harmless."""
    rng = random.Random(7)
    texts, toxic = [], []
    for i in range(400):
        own = [f"{rng.choice('bcdfgklm')}{rng.choice('aeiou')}{rng.choice('nprst')}" for _ in range(rng.randrange(40, 120))]
        own += ["go", "back", "home"]
        rng.shuffle(own)
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            for _ in range(3):
                own.insert(rng.randrange(len(own)), "go back home" if i % 8 else "you zug")
        texts.append(" ".join(own))
    labels = spark.createDataFrame([(i, x) for i, x in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    scores = {r.id: r.score for r in score_toxicity(docs_table(spark, texts), labels).collect()}
    assert np.mean([(scores[i] >= 0.5) == toxic[i] for i in range(0, 400, 3)]) > 0.9


def test_isotonic_means_never_fall():
    x, y = isotonic(np.arange(5.0), np.array([0.0, 3, 1, 2, 4]), np.full(5, 4.0))
    assert list(y) == [0, 0.5, 1] and list(x) == [0, 2, 4]


def test_empty_tables(spark):
    docs = docs_table(spark, ["x"]).limit(0)
    bench = spark.createDataFrame([], "item_id string, text string")
    assert not drop_repeated_lines(docs, 40, 5).count()
    assert not near_duplicates(docs).count()
    assert not find_benchmark_passages(docs, bench).count()
    assert not remove_repeated_strings(docs).count()


def test_common_licences_are_found_with_and_without_title(spark):
    """Licence files made up from the known terms: wrapped, titled and signed in several ways."""
    files, want = [], []
    for name, (titles, terms) in LICENCES.items():
        for title in ["", *titles]:
            for width in (50, 72, 79):
                wrapped = "\n\n".join(textwrap.fill(part, width) for part in terms.split("\n\n"))
                head = f"{title}\n\n" if title else ""
                files += [f"{head}Copyright (c) 2024, Some Authors\n\n{wrapped}\n", f"{head}{wrapped}", f"{wrapped} Or not."]
                want += [name, name, None]
    found = {r.id: r.licence for r in match_licences(docs_table(spark, files), common_licences(spark)).collect()}
    assert [found[i] for i in sorted(found)] == want


def test_dictionary_does_not_depend_on_the_order_of_texts(spark):
    """The texts are made up for the test."""
    rng = random.Random(8)
    texts = spark.createDataFrame([(0, words(rng, 80, 300)) for _ in range(200)], "label int, text string")
    up, down = (texts.coalesce(1).sortWithinPartitions("text", ascending=way) for way in (True, False))
    assert toxicity._trained(up, 0, 150, 4096) == toxicity._trained(down, 0, 150, 4096)
