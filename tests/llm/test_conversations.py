"""Repair and prefix trees of conversations against brute-force Python.

All conversations here are made up for the tests; many are damaged on purpose.
"""

import hashlib
import random
from functools import lru_cache

import pytest

from trafficprep.llm.conversation_repair import conversation_digests, repair_conversations, repair_run
from trafficprep.llm.conversation_trie import Trie, conversation_trie

TURNS = "conv_id long, turn long, role string, text string, id string, at int"


def frame(spark, rows):
    """Turns with extra columns whose names clash with those used inside."""
    return spark.createDataFrame([(*r, "other", 7) for r in rows], TURNS)


def repaired_by_hand(rows):
    """Faults, cheapest edits and repaired lines of one conversation's (turn, role, text) rows."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "", r[2] is not None, r[2] or ""))
    white = " \t\n\v\f\r"
    faults, seen = [], set()
    for _, role, text in rows:
        body = (text or " ").strip(white)
        said = (" " if role is None else role, " " if text is None else text)
        faults.append("blank" if not body else "duplicate" if said in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add(said)

    @lru_cache(None)
    def best(i, state, inserted):
        """Least (cost, edits, lines) from row i on; state: what has been said so far."""
        options = []
        if i == len(rows) and state in ("", "a"):
            options.append((0, "", ()))
        expected = "assistant" if state == "u" else "user"
        if inserted < 2:
            c, e, lines = best(i, expected[0], inserted + 1)
            options.append((3 + c, "I" + e, (expected + ":", *lines)))
        if i < len(rows):
            c, e, lines = best(i + 1, state, 0)
            options.append((4 + c, "D" + e, lines))
            _, role, text = rows[i]
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] == "truncated" else 0
                initial = (role or " ")[:1]
                if initial == expected[0] or (initial == "s" and state == ""):
                    c, e, lines = best(i + 1, initial, 0)
                    options.append((extra + c, "K" + e, (f"{role}:{text}", *lines)))
                c, e, lines = best(i + 1, expected[0], 0)
                options.append((3 + extra + c, "R" + e, (f"{expected}:{text}", *lines)))
        return min(options, default=(10**9, "", ()))

    for start in range(len(rows), 0, -50):  # from the end on, so that the recursion stays shallow
        best(start, "u", 0)
    cost, edits, lines = best(0, "", 0)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(r or " ")[:1] for _, r, _ in rows]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        edits,
        hashlib.sha256("\n".join(lines).encode()).hexdigest() if lines else None,
    )


def conversations(seed, count, longest):
    rng = random.Random(seed)
    texts = ["Yes.", "No!", "Why?", "and then", "", " \t", None, "So be it. ", "É.", "a\nb."]
    roles = ["user", "assistant", "system", "tool", None, "", "User", "sage"]
    for name in range(count):
        rows, speaker = [], 0
        for turn in range(rng.randint(1, longest)):
            speaker += 1
            role = roles[speaker % 2] if rng.random() < 0.7 else rng.choice(roles)
            text = f"Number {turn}." if rng.random() < 0.6 else rng.choice(texts)
            rows += [(None if rng.random() < 0.05 else turn * rng.choice([1, 1, 1, 2]), role, text)] * rng.choice([1] * 9 + [2])
        yield name - 1 if name else None, rows


def check_repairs(spark, all_rows):
    table = [(name, *row) for name, rows in all_rows.items() for row in rows]
    random.Random(1).shuffle(table)
    found = repair_conversations(frame(spark, table))
    digests = {r["id"]: r["sha256"] for r in conversation_digests(found.turns).collect()}
    fields = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    got = {r["id"]: (*(r[f] for f in fields), digests.get(r["id"])) for r in found.audits.collect()}
    assert got == {name: repaired_by_hand(rows) for name, rows in all_rows.items()}


def test_repairs_equal_an_exhaustive_search(spark):
    check_repairs(spark, dict(conversations(3, 400, 12)))


def test_long_conversations_are_repaired_in_runs(spark):
    check_repairs(spark, dict(conversations(5, 6, 200)))


def test_sound_conversations_stay_as_they_are(spark):
    rows = [(1, i, role, f"Turn {i}.") for i, role in enumerate(["system", "user", "assistant", "user", "assistant"])]
    found = repair_conversations(frame(spark, rows))
    assert [r["change"] for r in found.turns.collect()] == ["kept"] * 5
    assert found.audits.first()["cost"] == 0


def test_no_conversations(spark):
    found = repair_conversations(frame(spark, []))
    assert found.audits.count() == found.turns.count() == conversation_digests(found.turns).count() == 0


def test_one_run_for_every_state():
    best = repair_run("ua", "..", "e")
    assert best["a"] == (0, "KK") and best["u"] == (3, "KKI") and best["e"] == (8, "DD")
    assert "s" not in best


def tree_by_hand(paths):
    """Every beginning's row, from the (role, text) turns of each conversation."""
    members, ends = {}, {}
    for name, turns in paths.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(name)
        ends.setdefault(turns, []).append(name)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    rows, below = set(), {}
    for node in sorted(members, key=len, reverse=True):
        inside = [below[child] for child in children.get(node, [])]
        leaves = sum(n for n, _ in inside) or 1
        saved = sum(s for _, s in inside) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        below[node] = leaves, saved
        parent = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        rows.add((min(members[node]), len(node), parent, len(members[node]), len(children.get(node, [])), leaves, saved, digest))
    return rows


def tree(spark, paths, ids=()):
    rows = [(name, i, *said) for name, turns in paths.items() for i, said in enumerate(turns)]
    random.Random(0).shuffle(rows)
    named = spark.createDataFrame([(i,) for i in {*ids, *paths}], "conv_id long")
    fields = ["id", "depth", "parent_id", "n_convs", "n_children", "n_leaves", "saved", "ends_sha256"]
    found = conversation_trie(frame(spark, rows).repartition(5), ids=named).select(fields).collect()
    assert len(found) == len(set(found))
    return {tuple(r) for r in found}


@pytest.mark.parametrize("turns_at_once", [10, 400_000])
def test_tree_of_conversations(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr("trafficprep.llm.conversation_trie.TRIE_TURNS", turns_at_once)
    rng = random.Random(turns_at_once)
    said = [("user", "Hé"), ("user", "Hello."), ("assistant", ""), ("assistant", "\U0001f600!"), ("user", "user")]
    paths = {}
    for name in range(300):
        old = paths[rng.randrange(name)] if name and rng.random() < 0.8 else ()
        paths[name * 7 % 300] = old[: rng.randint(0, len(old))] + tuple(rng.choices(said, k=rng.choice([0, 1, 1, 2, 30])))
        paths.setdefault(name, ())
    assert tree(spark, paths) == tree_by_hand(paths)


def test_trie_finds_every_place():
    """A caterpillar of long runs, each cut many times, with look-ups after every insertion."""
    rng = random.Random(9)
    spine = [b"", *(b"s%d" % i for i in range(1, 200))]
    trie, seen = Trie(1), {b""}
    for name in range(300):
        depth = rng.randrange(200)
        keys = spine[: depth + 1] + [b"%d-%d" % (name, i) for i in range(rng.randrange(4))]
        _, agreed = trie.locate(keys)
        assert agreed == max(i for i, key in enumerate(keys) if key in seen)
        trie.insert(name, keys, list(range(len(keys))), [1])
        seen.update(keys)
    assert {row[1] for row in trie.spread()} == seen


def test_tree_without_conversations_or_turns(spark):
    assert tree(spark, {}) == set()
    assert tree(spark, {}, ids=[4, 10, 9]) == tree_by_hand({4: (), 10: (), 9: ()})
    assert conversation_trie(frame(spark, [(None, 1, "user", "Lost."), (1, None, None, None)])).count() == 2
