"""Repair of conversations with missing, empty, repeated, cut off or misnamed turns.

A sound conversation may begin with a system turn and then alternates between
user and assistant, who has the last word; an empty one is sound, too.  Each
conversation is made sound by the cheapest edits:

    Keep a turn                       0   (5 more if its text is cut off)
    Rerole it to user or assistant    1   (5 more if its text is cut off)
    Delete it                         2   (a must for blank and repeated turns)
    Insert an empty turn              5

Of equally cheap edits, those whose initials come first in ASCII are taken.

What is left to pay depends only on the turns still to come and on whose turn
it is, so it is worked out backwards.  Only every so many turns, about the
square root of their number, are these costs kept; the edits are then read off
forwards, working out again one stretch between kept costs at a time.  A long
conversation is cut into segments for several tasks: each sums up its segment
as the costs from each state into each other one, and the sums are chained.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import chain, groupby, islice
from math import inf, isqrt
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkdw.llm.tables import landed
from sparkdw.operators.scd import assign_surrogate_keys

DELETE, INSERT, REROLE, CUT_OFF = 2, 5, 1, 5

# A state is the turn before: none, system, user or assistant.
STATES = range(4)
#: The state after a kept turn, by its role's initial; others don't fit.
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after an inserted or renamed turn: whoever must speak next.
NEXT = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}

# A turn's code is its role's initial (x: another one), in capitals if its text
# is cut off, or one of these if it must go.
MUST_GO = {"1": "s", "2": "u", "3": "a", "4": "x"}
LEGAL = {"su", "ua", "au"}

#: What doesn't count as text.
SPACE = " \t\n\v\f\r"

#: Turns of a segment, at most.
SEGMENT = 65_536

Costs = tuple[float, ...]


def _with_inserts(costs: list[float]) -> Costs:
    for _ in range(2):  # never more than two in a row
        costs = [min(costs[s], INSERT + costs[NEXT[s]]) for s in STATES]
    return tuple(costs)


#: At the end, only an empty conversation or an assistant's turn will do.
END = _with_inserts([0, inf, inf, 0])


def _moves(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can become of a turn: edit, cost and new state, in ASCII order."""
    yield "D", DELETE, state
    if code not in MUST_GO:
        fault = CUT_OFF if code.isupper() else 0
        kept = KEPT.get(code.lower(), {}).get(state)
        if kept is not None:
            yield "K", fault, kept
        yield "R", REROLE + fault, NEXT[state]


def _before(code: str, after: Costs) -> Costs:
    """Costs in each state before a turn, from those after it."""
    return _with_inserts([min(cost + after[new] for _, cost, new in _moves(code, s)) for s in STATES])


@lru_cache(10_000)
def _start_costs(codes: str, after: Costs) -> Costs:
    for code in reversed(codes):
        after = _before(code, after)
    return after


@lru_cache(10_000)
def cheapest_edits(codes: str, after: Costs = END, state: int = 0, last: bool = True) -> tuple[str, int]:
    """The edits' initials for turns of these ``codes``, and the state after them.

    ``after`` are the costs still to pay behind them, by state; with ``last``
    nothing is behind them, and turns may still be added there.
    """
    step = isqrt(len(codes)) + 1
    starts = range(0, len(codes), step)
    kept = [after]
    for i in reversed(starts):
        kept.append(_start_costs(codes[i : i + step], kept[-1]))
    edits = []
    kept.pop()
    for i in starts:
        stretch, costs = codes[i : i + step], [kept.pop()]
        for code in reversed(stretch):
            costs.append(_before(code, costs[-1]))
        here = costs.pop()
        for code in stretch:
            behind = costs.pop()
            while True:
                left = here[state]
                tight = {edit: new for edit, cost, new in _moves(code, state) if cost + behind[new] == left}
                if "D" not in tight and INSERT + here[NEXT[state]] == left:
                    edits.append("I")
                    state = NEXT[state]
                    continue
                edit = min(tight)
                edits.append(edit)
                state = tight[edit]
                break
            here = behind
    while last and state in (1, 2):
        edits.append("I")
        state = NEXT[state]
    return "".join(edits), state


def _sums(codes: pd.Series) -> pd.Series:
    """A segment's costs from each state (outer) into each other one (inner)."""
    into = [tuple(0 if s == end else inf for s in STATES) for end in STATES]
    return codes.map(lambda c: [float(x) for start in zip(*(_start_costs(c, end) for end in into)) for x in start])


def _walks(codes: pd.Series, after: pd.Series, last: pd.Series) -> pd.DataFrame:
    """A segment's edits and last state for each state that it may begin in."""
    found = [[cheapest_edits(c, tuple(a), s, bool(z)) if _start_costs(c, tuple(a))[s] < inf else ("", 0) for s in STATES]
             for c, a, z in zip(codes, after, last)]
    return pd.DataFrame({"edits": [[e for e, _ in f] for f in found], "states": [[s for _, s in f] for f in found]})


def _per_conversation(
    rows: DataFrame, order: Sequence[str | Column], work: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Give ``work`` each conversation's rows in ``order``; they stream through
    and are never held together."""
    kind = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = chain.from_iterable(b.to_pylist() for b in batches)
        out = chain.from_iterable(work(own) for _, own in groupby(every, itemgetter("conv_id")))
        while part := list(islice(out, 1000)):
            yield pa.RecordBatch.from_pylist(part, kind)

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order).mapInArrow(run, schema)


def _costs_behind(segments: Iterator[dict]) -> Iterator[dict]:
    """From a conversation's last segment to its first: what is left to pay."""
    after, last = END, True
    for row in segments:
        sums = row["sums"]
        before = tuple(min(sums[4 * s + end] + after[end] for end in STATES) for s in STATES)
        yield row | {"after": after, "last": last, "cost": before[0]}
        after, last = before, False


def _chosen(segments: Iterator[dict]) -> Iterator[dict]:
    """From a conversation's first segment to its last: the edits of the state
    that it begins in, and neighbours that don't get along."""
    state, speaker, cost = 0, "", None
    for row in segments:
        codes, edits, place, now = row["codes"], [], row["start"], state
        for edit in row["edits"][state]:
            role = None
            if edit in "IR":
                now = NEXT[now]
                role = ROLES[now]
            elif edit == "K":
                now = KEPT[codes[place - row["start"]].lower()][now]
            edits.append({"edit": edit, "new_role": role, "place": None if edit == "I" else place})
            place += edit != "I"
        roles = speaker + "".join(MUST_GO.get(c, c.lower()) for c in codes)
        illegal = sum(roles[i : i + 2] not in LEGAL for i in range(len(roles) - 1))
        cost = row["cost"] if cost is None else 0
        yield {"conv_id": row["conv_id"], "segment": row["segment"], "cost": int(cost), "illegal": illegal, "edits": edits}
        state, speaker = row["states"][state], roles[-1]


def _turns(rows: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the order of conversations and turns."""
    filled = rows.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    # Turns of one number follow their roles and texts.
    filled = filled.withColumn("head", F.left("text", F.lit(32))).withColumn("hash", F.xxhash64("text"))
    filled = filled.withColumn("copy", F.monotonically_increasing_id())
    placed = assign_surrogate_keys(filled, ["conv_id", "turn", "role", "head", "hash", "copy"], "place")
    return placed.select("conv_id", "turn", "role", "text", "place")


def _faults(turns: DataFrame) -> DataFrame:
    """Each turn's first ``fault``, if any, and its ``code``, without its text."""
    said = F.rtrim("text", F.lit(SPACE))
    own = turns.select(
        "conv_id", "turn", "place", "role", F.md5(F.col("text").cast("binary")).alias("digest"),
        F.right(said, F.lit(1)).alias("end"),
    )
    first = own.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place"))
    own = own.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = (
        F.when(F.col("end") == "", "blank").when(F.col("first").isNull(), "duplicate")
        .when(~F.col("end").isin(".", "!", "?"), "truncated")
    )
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("x")
    code = (
        F.when(F.col("fault") == "truncated", F.upper(initial))
        .when(F.col("fault").isNotNull(), F.translate(initial, "suax", "1234")).otherwise(initial)
    )
    return own.withColumn("fault", fault).select("conv_id", "turn", "place", "fault", code.alias("code"))


def _plans(faults: DataFrame, segment: int) -> DataFrame:
    """The edits of each segment of each conversation, with its cost (told once)."""
    ordered = F.sort_array(F.collect_list(F.struct("place", "code")))
    segments = faults.groupBy("conv_id", F.floor(F.col("place") / segment).alias("segment")).agg(
        F.array_join(ordered["code"], "").alias("codes"), F.min("place").alias("start")
    )
    base = "conv_id " + faults.schema["conv_id"].dataType.simpleString() + ", segment long"
    summed = segments.withColumn("sums", F.pandas_udf(_sums, "array<double>")("codes"))
    behind = _per_conversation(
        summed, [F.desc("segment")], _costs_behind,
        base + ", codes string, start long, after array<double>, last boolean, cost double",
    )
    # Long conversations are spread out again.
    walks = F.pandas_udf(_walks, "edits array<string>, states array<int>")("codes", "after", "last")
    walked = behind.repartition("conv_id", "segment").withColumn("walks", walks)
    walked = walked.select("conv_id", "segment", "codes", "start", "cost", "walks.*")
    edits = "array<struct<edit:string,new_role:string,place:long>>"
    return _per_conversation(
        walked, ["segment"], _chosen, f"{base}, cost long, illegal long, edits {edits}"
    )


def _edited(turns: DataFrame, plans: DataFrame) -> DataFrame:
    steps = plans.select("conv_id", "segment", F.posexplode("edits").alias("step", "x")).select(
        "conv_id", "segment", "step", "x.*"
    )
    return steps.join(turns.select("place", "role", "text"), "place", "left").select(
        "conv_id", "segment", "step", "edit", F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def edited_turns(rows: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """What becomes of the turns in ``rows`` (conv_id, turn, role, text).

    One row per turn, old or new: conv_id, segment and step (which order a
    conversation's turns), edit (K, R, D or I), role and text.  Without those
    deleted, this is the sound conversation.

    Turns go by number, null first, then by role and text.  A null role or
    text counts as empty, a null conv_id as one conversation; other columns
    are ignored.
    """
    turns = _turns(rows)
    return _edited(turns, _plans(_faults(turns), segment))


def _digests(steps: Iterator[dict]) -> Iterator[dict]:
    audit, digest, between = [], sha256(), ""
    for row in steps:
        audit.append(row["edit"])
        if row["edit"] != "D":
            digest.update(f"{between}{row['role']}:{row['text']}".encode())
            between = "\n"
    yield {"conv_id": row["conv_id"], "audit": "".join(audit), "repaired_sha256": digest.hexdigest()}


def repair_report(rows: DataFrame, conversations: DataFrame, segment: int = SEGMENT) -> DataFrame:
    """What was wrong with each of the ``conversations`` (conv_id), and its repair.

    gaps counts missing turn numbers between the first and the last; blank,
    duplicate and truncated count turns by their first fault, illegal counts
    neighbours whose roles don't follow each other.  cost and audit (the edits'
    initials) tell of the repair, repaired_sha256 is the digest of its turns as
    ``role:text`` lines.  Conversations without rows have zeros and empty texts.
    """
    turns = _turns(rows)
    faults = landed(_faults(turns), "turn-faults")
    plans = landed(_plans(faults, segment), "turn-edits")
    count = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    found = faults.groupBy("conv_id").agg(numbers.alias("gaps"), *map(count, ("blank", "duplicate", "truncated")))
    paid = plans.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    id_type = rows.schema["conv_id"].dataType.simpleString()
    repaired = _per_conversation(
        _edited(turns, plans), ["segment", "step"], _digests, f"conv_id {id_type}, audit string, repaired_sha256 string"
    )
    out = conversations.select("conv_id").distinct()
    for part in (found, paid, repaired):
        part = part.withColumnRenamed("conv_id", "_id")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
    number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return out.select(
        "conv_id", *map(number, ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
