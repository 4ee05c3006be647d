"""Repair the turn structure of conversations with the fewest edits.

A sound conversation is empty, or holds an optional system turn and then user and assistant
turns in alternation, ending with the assistant.  Damaged ones are mended by deleting turns,
giving a turn another role, and inserting empty turns.

The edits come from an alignment of the turns with the sound role string of each feasible
length (Wagner-Fischer).  A quick repair gives a first cost; only lengths, and only cells near
the diagonal, that could match the best cost so far are looked at (Ukkonen's band).  Of equally
cheap repairs the one whose list of edits comes first in ASCII order is taken.

A conversation may be of any length.  Its turns are cut into short runs,
aligned apart from each other for every state in which the run may begin, and then joined
from left to right.  That join and the audit need a few bytes per turn in one task; texts stay
where they are until the repaired turns are put out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficprep.llm.digests import joined_digests
from trafficprep.session import stage

#: Costs of the edits, and of keeping a turn whose text breaks off.
DELETE, INSERT, REROLE, BROKEN_OFF = 4, 3, 3, 3
#: Turns that are aligned at once: 2 to this power.
RUN_BITS = 6
#: How far a repair has come: nothing yet, after the system turn, user said, assistant said.
EMPTY, SYSTEM, USER, ASSISTANT = "esua"

_WHITE = r"\x20\x09-\x0D"


def _fault(repeated: Column) -> Column:
    """``b`` blank, ``d`` said before, ``t`` breaks off, ``.`` sound; the first that applies."""
    text = F.coalesce("text", F.lit(""))
    return (
        F.when(~text.rlike(f"[^{_WHITE}]"), "b")
        .when(repeated, "d")
        .when(~text.rlike(rf"[.!?][{_WHITE}]*\z"), "t")
        .otherwise(".")
    )


def ordered_turns(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Write the turns in order, numbered by ``at``; a long conversation spans many partitions.

    The order is that of id, turn (nulls first), role and text.  Returns ``id, turn, role, text,
    at`` and ``run``; a run holds consecutive turns of one conversation.
    """
    order = ["id", "turn", "role", "text"]
    named = turns.select(F.col(id_col).alias("id"), "turn", "role", "text")
    placed = named.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    return stage(placed.withColumn("run", F.shiftright("at", RUN_BITS)), "ordered-turns")


def turn_faults(ordered: DataFrame) -> DataFrame:
    """Each turn's role initial and fault: ``id, run, at, initial, fault``, without its text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    owner = F.coalesce(F.col("id").cast("string"), F.lit(""))
    said = F.md5(F.concat_ws(":", F.length(owner), owner, F.length(role), role, text))
    slim = ordered.withColumns({"said": said, "fault": _fault(F.lit(False))})
    first = slim.groupBy("said").agg(F.min("at").alias("first"), F.count("*").alias("n")).where("n > 1")
    first = stage(first.select("said", "first"), "repeated-turns")
    repeated = (F.col("at") > F.col("first")) & (F.col("fault") != "b")
    initial = F.substring("role", 1, 1)
    return slim.join(first, "said", "left").select(
        "id",
        "run",
        "at",
        F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"),
        F.when(repeated, "d").otherwise(F.col("fault")).alias("fault"),
    )


def sound_roles(state: str, length: int, system: bool = False) -> str:
    """The role initials that ``length`` turns must have after ``state``."""
    first = SYSTEM if system else ""
    pairs = "au" if state == USER else "ua"
    return first + (pairs * (length // 2 + 1))[: length - len(first)]


def align(roles: str, faults: str, target: str, limit: int) -> tuple[int, str] | None:
    """Cheapest edits from turns to the target roles, or None if they cost more than ``limit``.

    ``roles`` and ``faults`` have one letter per turn (``-`` for any other role).  The edits
    are D(elete), I(nsert), K(eep) and R(erole); of equally cheap ones the least string.
    """
    n, m = len(roles), len(target)
    never = limit + 1

    def drift(k: int) -> int:
        """Least cost of having ``k`` more target roles than turns."""
        return INSERT * k if k > 0 else -DELETE * k

    band = [k for k in range(-n, m + 1) if drift(k) + drift(m - n - k) <= limit]
    if not band:
        return None
    low, high = band[0], band[-1]
    # rest[i][j - i - low]: least cost of the turns from i on and the roles from j on.
    rest = [[never] * (high - low + 2) for _ in range(n + 2)]

    def choices(i: int, j: int):
        """(edit, cost with all that follows, next i, next j) in the order of the letters."""
        at = j - i - low
        if i < n and at > 0:
            yield "D", DELETE + rest[i + 1][at - 1], i + 1, j
        if j < m and target[j] != SYSTEM:
            yield "I", INSERT + rest[i][at + 1], i, j + 1
        if i < n and j < m and faults[i] not in "bd":
            cost = rest[i + 1][at] + (BROKEN_OFF if faults[i] == "t" else 0)
            if roles[i] == target[j]:
                yield "K", cost, i + 1, j + 1
            elif target[j] != SYSTEM:
                yield "R", REROLE + cost, i + 1, j + 1

    for i in range(n, -1, -1):
        for j in range(min(m, i + high), max(0, i + low) - 1, -1):
            if i == n and j == m:
                rest[i][j - i - low] = 0
            else:
                rest[i][j - i - low] = min((c[1] for c in choices(i, j)), default=never)
    cost = rest[0][-low] if low <= 0 <= high else never
    if cost > limit:
        return None
    edits, i, j = [], 0, 0
    while i < n or j < m:
        left = rest[i][j - i - low]
        edit, _, i, j = next(c for c in choices(i, j) if c[1] == left)
        edits.append(edit)
    return cost, "".join(edits)


def _quick_cost(roles: str, faults: str, state: str) -> int:
    """Cost of one valid repair of a run: rerole whatever has the wrong role."""
    cost, expected = 0, "a" if state == USER else "u"
    for role, fault in zip(roles, faults):
        if fault in "bd":
            cost += DELETE
            continue
        cost += (role != expected) * REROLE + (fault == "t") * BROKEN_OFF
        expected = "a" if expected == "u" else "u"
    return cost


@lru_cache(maxsize=100_000)
def repair_run(roles: str, faults: str, state: str) -> dict[str, tuple[int, str]]:
    """The best repair of a run that begins in ``state``, for each state it can end in."""
    n, gone = len(roles), sum(f in "bd" for f in faults)
    # Any end but the empty ones is at most two insertions away from the quick repair.
    limit = _quick_cost(roles, faults, state) + 2 * INSERT
    best: dict[str, tuple[int, str]] = {}

    def least(length: int) -> int:
        return DELETE * max(gone, n - length) + INSERT * max(0, length - (n - gone))

    targets = [(least(length), length, False) for length in range(n + limit // INSERT + 1)]
    if state == EMPTY and "s" in roles:
        targets += [(least(length), length, True) for length in range(1, n + limit // INSERT + 1)]
    for bound, length, system in sorted(targets):
        target = sound_roles(state, length, system)
        end = target[-1] if target else state
        # Few turns survive at these ends, so the quick repair says nothing about their cost.
        known = limit if end in (USER, ASSISTANT) and length else DELETE * n
        known = min(known, best[end][0]) if end in best else known
        if bound <= known and (found := align(roles, faults, target, known)):
            best[end] = min(best.get(end, found), found)
    return best


def _cheapest(runs: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """The cheapest repair of a conversation: cost, edits, and (state, edits) of each run."""
    ways = {EMPTY: (0, "", None)}
    for roles, faults in runs:
        after: dict[str, tuple] = {}
        for state, (cost, audit, steps) in ways.items():
            for end, (more, edits) in repair_run(roles, faults, state).items():
                way = cost + more, audit + edits, (steps, (state, edits))
                if end not in after or way[:2] < after[end][:2]:
                    after[end] = way
        ways = after
    cost, audit, steps = min((ways[end] for end in (EMPTY, ASSISTANT) if end in ways), key=lambda way: way[:2])
    parts = []
    while steps:
        steps, part = steps
        parts.append(part)
    return cost, audit, parts[::-1]


def outcomes(roles: str, state: str, edits: str) -> list[str]:
    """What becomes of each turn of a run, as letters: ``k`` stays, ``u`` and ``a`` gets that
    role, ``U`` and ``A`` is a new turn beside it; a deleted turn has none."""
    out, at = [""] * len(roles), 0
    for edit in edits:
        place = min(at, len(roles) - 1)
        if edit != "D":
            state = SYSTEM if edit == "K" and roles[at] == "s" else "a" if state == USER else "u"
            out[place] += "k" if edit == "K" else state if edit == "R" else state.upper()
        at += edit != "I"
    return out


_REPAIR = (
    "id {id}, run long, first long, outcomes array<string>, "
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string"
)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per conversation a row for each run, and one without ``run`` for the whole."""

    def rows():
        for batch in batches:
            kinds.append(batch.schema.field("id").type)
            yield from zip(*(column.to_pylist() for column in batch.columns))

    kinds: list[pa.DataType] = []
    out: list[tuple] = []

    def take() -> pa.RecordBatch:
        types = [kinds[0], pa.int64(), pa.int64(), pa.list_(pa.string()), *[pa.int64()] * 5, pa.string()]
        names = ["id", "run", "first", "outcomes", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*out), types)]
        out.clear()
        return pa.RecordBatch.from_arrays(arrays, names)

    for name, found in groupby(rows(), key=itemgetter(0)):
        runs = list(found)
        cost, audit, parts = _cheapest([(roles, faults) for *_, roles, faults in runs])
        for (_, run, first, roles, _), (state, edits) in zip(runs, parts):
            out.append((name, run, first, outcomes(roles, state, edits), *[None] * 6))
        roles, faults = ("".join(run[i] for run in runs) for i in (3, 4))
        illegal = sum(roles[i : i + 2] not in ("su", "ua", "au") for i in range(len(roles) - 1))
        out.append((name, None, None, None, *map(faults.count, "bdt"), illegal, cost, audit))
        if len(out) > 5_000:
            yield take()
    if out:
        yield take()


@dataclass
class RepairedConversations:
    """``audits``: one row per conversation, ``id, gaps, blank, duplicate, truncated, illegal,
    cost, audit``.  ``turns``: the repaired turns, ``id, at, place, role, text, change``; they
    are in order by ``at`` and ``place``."""

    audits: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, id_col: str = "conv_id") -> RepairedConversations:
    """Find the faults of every conversation and repair its turn structure.

    ``turns`` has the columns ``turn``, ``role``, ``text`` and ``id_col``; others are ignored.
    Turns are taken by number (nulls first), then role and text.  A blank turn and one whose
    role and text were said before are always deleted.  Null texts are blank; a null role fits
    nowhere, so its turn is deleted or gets a role.  Rows without an id form one conversation.
    An empty table gives empty results.
    """
    ordered = ordered_turns(turns, id_col)
    letters = F.sort_array(F.collect_list(F.struct("at", "initial", "fault")))
    runs = turn_faults(ordered).groupBy("id", "run").agg(letters.alias("turns")).select(
        "id",
        "run",
        F.get("turns", 0)["at"].alias("first"),
        F.array_join("turns.initial", "").alias("roles"),
        F.array_join("turns.fault", "").alias("faults"),
    )
    schema = _REPAIR.format(id=ordered.schema["id"].dataType.simpleString())
    # The letters are few bytes but much work, so Spark mustn't merge these partitions by size.
    spread = runs.repartition(int(runs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "id")
    found = stage(spread.sortWithinPartitions("id", "run").mapInArrow(_repair, schema), "repairs")

    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    gaps = ordered.groupBy("id").agg(F.coalesce(span, F.lit(0)).cast("long").alias("gaps"))
    whole = found.where("run is null").drop("run", "first", "outcomes").withColumnRenamed("id", "whole_id")
    audits = gaps.join(whole, F.col("id").eqNullSafe(F.col("whole_id"))).drop("whole_id")

    parts = found.where("run is not null").select(F.col("id").alias("run_id"), "run", "first", "outcomes")
    rows = ordered.join(parts, (ordered["run"] == parts["run"]) & F.col("id").eqNullSafe(F.col("run_id")))
    outcome = F.get("outcomes", (F.col("at") - F.col("first")).cast("int"))
    each = rows.select("id", "at", "role", "text", F.posexplode(F.split(outcome, "")).alias("place", "letter"))
    new = F.col("letter").isin("U", "A")
    repaired = each.where("letter <> ''").select(
        "id",
        "at",
        "place",
        F.when(F.col("letter") == "k", F.col("role")).when(F.lower("letter") == "u", "user").otherwise("assistant").alias("role"),
        F.when(new, "").otherwise(F.col("text")).alias("text"),
        F.when(new, "inserted").when(F.col("letter") == "k", "kept").otherwise("reroled").alias("change"),
    )
    return RepairedConversations(audits, repaired)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``id, sha256`` of each conversation's lines ``role:text``, joined by line breaks.

    ``turns`` are those of :func:`repair_conversations`.
    """
    lines = turns.select("id", "at", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return joined_digests(lines, "id", ["at", "place"], "line", "\n")
