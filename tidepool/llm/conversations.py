"""Repairs damaged conversations with the cheapest edits that make their roles take turns.

Afterwards the roles read: an optional system message, then user and assistant in turn, the
assistant last; or nothing. Keeping a message is free, giving it the role user or assistant or
inserting an empty one costs 2, deleting costs 3. Blank and repeated messages have to go. A
message that breaks off costs 1 more unless it is deleted.

The cheapest edits are a shortest path through four states: nothing yet, or the last role. All
messages are sorted once, and each sorted part of a conversation (a segment) is solved by itself,
so that one very long conversation is no single task. The costs from a segment's start to the end
of the conversation depend on the segment after it, which at first is guessed. Segments with a
wrong guess are solved again, back from their end, until their costs differ from the guessed ones
by the same constant in every state: from there on all decisions are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.llm.rows import BLANKS, saved

# States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
_KEEP = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "o": {}}
_NEXT = (2, 2, 3, 2)  # state after the user or assistant message that may follow
_END = (0, 4, 2, 0)  # cost of the messages still missing at the end
Costs = tuple[int, int, int, int]


@lru_cache(None)
def _before(after: Costs, code: str) -> tuple[Costs, int]:
    """Costs to the end from before a message, given those from after it, less the smallest of them.

    `code` is the message's role (s, u, a, o for others) and fault (b, d, t or -).
    """
    role, fault = code
    broken = fault == "t"
    costs = []
    for state in range(4):
        options = [3 + after[state]]
        if fault not in "bd":
            options.append(2 + broken + after[_NEXT[state]])
            if state in _KEEP[role]:
                options.append(broken + after[_KEEP[role][state]])
        costs.append(min(options))
    for _ in range(2):
        costs = [min(cost, 2 + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    least = min(costs)
    return tuple(cost - least for cost in costs), least


@lru_cache(None)
def _edits(after: Costs, code: str, state: int) -> tuple[str, int, int]:
    """The cheapest edits at a message, the state after it and their cost.

    u and a are inserted messages, D deletes the message, K keeps it, U and A change its role. Of
    equally cheap edits, delete comes before insert, keep and a new role.
    """
    role, fault = code
    broken = fault == "t"
    costs, added = _before(after, code)
    done, spent = "", 0
    while True:
        to, left = _NEXT[state], costs[state] + added
        if left == 3 + after[state]:
            return done + "D", state, spent + 3
        if left == 2 + added + costs[to]:
            done, spent, state = done + "ua"[to - 2], spent + 2, to
        elif fault not in "bd" and state in _KEEP[role] and left == broken + after[_KEEP[role][state]]:
            return done + "K", _KEEP[role][state], spent + broken
        else:
            return done + "UA"[to - 2], to, spent + 2 + broken


def _codes(segment: str) -> list[str]:
    return [segment[i : i + 2] for i in range(0, len(segment), 2)]


def costs_before(segment: str, after: Costs, guessed: Costs | None = None, known: Costs | None = None) -> Costs:
    """Costs from before a segment. With the costs `known` for a `guessed` end, the walk stops as soon
    as both differ by a constant only."""
    for code in reversed(_codes(segment)):
        if after == guessed:
            return known
        after = _before(after, code)[0]
        if guessed is not None:
            guessed = _before(guessed, code)[0]
    return after


def trace(segment: str, after: Costs, last: bool) -> list[tuple[str, int, int]]:
    """The edits of a segment, the state after it and the cost, for each state before it."""
    codes, ends = _codes(segment), [after]
    for code in reversed(codes[1:]):
        ends.append(_before(ends[-1], code)[0])
    found = []
    for state in range(4):
        done, cost = [], 0
        for code, end in zip(codes, reversed(ends)):
            edits, state, spent = _edits(end, code, state)
            done.append(edits)
            cost += spent
        while last and _END[state]:
            state = _NEXT[state]
            done.append("ua"[state - 2])
            cost += 2
        found.append(("".join(done), state, cost))
    return found


def _solved(segments: DataFrame) -> DataFrame:
    """`segments` with `after`, the costs from behind each segment to the end of its conversation."""
    spark, chain = segments.sparkSession, Window.partitionBy("conv_id").orderBy("part")
    schema = segments.schema.simpleString()[7:-1]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            for row in rows:
                after = tuple(row["following"] or _END)
                if row["before"] is None:
                    row["before"] = costs_before(row["codes"], after)
                elif tuple(row["after"]) != after:
                    row["before"] = costs_before(row["codes"], after, tuple(row["after"]), tuple(row["before"]))
                row["after"] = after
            yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    costs = F.lit(None).cast("array<int>")
    solved = segments.withColumns({"after": costs, "before": costs, "following": costs})
    while True:
        solved = saved(spark, solved.mapInArrow(solve, solved.schema), "conversation-costs").withColumn(
            "following", F.lead("before").over(chain)
        )
        if solved.filter("following is not null and following != after").isEmpty():
            return solved.withColumn("last", F.col("following").isNull()).drop("before", "following")


def _traced(solved: DataFrame) -> DataFrame:
    """The `edits` and `cost` of each segment, given the state that those before it lead to."""
    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [
                [{"edits": e, "state": s, "cost": c} for e, s, c in trace(row["codes"], tuple(row["after"]), row["last"])]
                for row in batch.select(["codes", "after", "last"]).to_pylist()
            ]
            kind = pa.list_(pa.struct([("edits", pa.string()), ("state", pa.int32()), ("cost", pa.int64())]))
            yield batch.select(["conv_id", "part", "first"]).append_column("paths", pa.array(paths, kind))

    earlier = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    paths = solved.select("conv_id", "part", "first", "codes", "after", "last").mapInArrow(
        follow, f"conv_id {dict(solved.dtypes)['conv_id']}, part long, first long, "
        "paths array<struct<edits: string, state: int, cost: long>>"
    ).withColumn("states", F.col("paths.state"))
    state = F.aggregate(F.collect_list("states").over(earlier), F.lit(0), lambda state, to: to[state])
    return paths.withColumn("path", F.col("paths")[state]).select("conv_id", "part", "first", "path.edits", "path.cost")


def repair_conversations(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations in `messages` (`conv_id`, `turn`, `role`, `text`; other columns are dropped).

    Returns the repaired messages (`conv_id`, `place`, `role`, `text`, in the order of `place`) and
    one report per conversation: `gaps` (missing turns), the first fault of each message counted as
    `blank`, `duplicate` (role and text seen earlier) or `truncated` (doesn't end in . ! or ?),
    `illegal` (neighbours whose roles don't follow each other), the `cost` of the repair and its
    `audit`: the initials of keep, rerole, delete and insert in order. Of equally cheap repairs the
    one with the least audit in ASCII order is taken.

    Messages are taken by turn, nulls first, then by role and text. Repeated rows are duplicates. A
    null role or text reads as one space. Roles count by their first letter.
    """
    spark = messages.sparkSession
    plain = messages.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")],
        F.monotonically_increasing_id().alias("copy"),
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy"]
    ordered = saved(spark, plain.repartitionByRange(*order).sortWithinPartitions(*order).drop("copy").withColumn(
        "place", F.monotonically_increasing_id()
    ), "ordered-messages")

    said = F.struct("role", "text")
    firsts = ordered.groupBy("conv_id", F.xxhash64(said).alias("said"), F.md5(F.concat_ws("\0", "role", "text")).alias("check")).agg(
        F.min("place").alias("place")
    ).select("place", F.lit(True).alias("new"))
    initial, ending = F.left("role", F.lit(1)), F.rtrim("text", F.lit(BLANKS))
    coded = ordered.join(firsts, "place", "left").select(
        "conv_id", "turn", "place", F.shiftright("place", 33).alias("part"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"),
        F.when(ending == "", "b").when(F.col("new").isNull(), "d")
        .when(F.right(ending, F.lit(1)).isin(".", "!", "?"), "-").otherwise("t").alias("fault"),
    )
    coded = saved(spark, coded, "coded-messages")
    in_order = F.array_sort(F.collect_list(F.struct("place", F.concat("initial", "fault").alias("code"))))
    segments = coded.groupBy("conv_id", "part").agg(F.min("place").alias("first"), in_order.alias("codes")).withColumn(
        "codes", F.array_join("codes.code", "")
    )
    traced = saved(spark, _traced(_solved(segments)), "edits")

    edits = traced.select("first", F.posexplode(F.regexp_extract_all("edits", F.lit("[ua]*[DKUA](?:[ua]+$)?"), F.lit(0))))
    made = F.filter(F.split("edits", ""), lambda edit: ~edit.isin("D", ""))
    repaired = ordered.join(edits.select((F.col("first") + F.col("pos")).alias("place"), F.col("col").alias("edits")), "place").select(
        "conv_id", "place", "role", "text", F.posexplode(made).alias("n", "edit")
    ).select(
        "conv_id", F.struct("place", "n").alias("place"),
        F.when(F.lower("edit") == "u", "user").when(F.lower("edit") == "a", "assistant").otherwise(F.col("role")).alias("role"),
        F.when(F.col("edit").isin("u", "a"), "").otherwise(F.col("text")).alias("text"),
    )
    return repaired, _report(coded, traced)


def _report(coded: DataFrame, traced: DataFrame) -> DataFrame:
    within, between = Window.partitionBy("conv_id", "part").orderBy("place"), Window.partitionBy("conv_id").orderBy("part")
    unlawful = lambda pair: (~pair.isin("su", "ua", "au")).cast("long")
    pairs = coded.withColumn("pair", F.concat("initial", F.lead("initial").over(within)))
    per_part = pairs.groupBy("conv_id", "part").agg(
        F.sum(unlawful(F.col("pair"))).alias("illegal"), F.min_by("initial", "place").alias("head"),
        F.max_by("initial", "place").alias("tail"),
    ).withColumn("edge", unlawful(F.concat("tail", F.lead("head").over(between))))
    illegal = per_part.groupBy("conv_id").agg(
        (F.coalesce(F.sum("illegal"), F.lit(0)) + F.coalesce(F.sum("edge"), F.lit(0))).alias("illegal")
    )
    faults = [F.count_if(F.col("fault") == name[0]).alias(name) for name in ("blank", "duplicate", "truncated")]
    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = coded.groupBy("conv_id").agg(F.coalesce(missing, F.lit(0)).alias("gaps"), *faults)
    audits = traced.groupBy("conv_id").agg(
        F.sum("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("part", "edits"))).alias("parts")
    ).select("conv_id", "cost", F.translate(F.array_join("parts.edits", ""), "uaUA", "IIRR").alias("audit"))
    return counts.join(illegal, "conv_id").join(audits, "conv_id")


def conversation_digests(messages: DataFrame) -> DataFrame:
    """`conv_id` and `sha256` of each conversation's `role:text`, joined by line feeds.

    The messages are read in order and hashed as they come, so even a very long conversation takes
    no more memory than one batch of rows.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        row = lambda ids, sums: pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(sums)], names=["conv_id", "sha256"])
        for batch in batches:
            for conv_id, line in zip(batch.column("conv_id").to_pylist(), batch.column("line").to_pylist()):
                if state is not None and conv_id == current:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conv_id, hashlib.sha256()
                state.update(line.encode())
            if done:
                yield row(*zip(*done))
                done = []
        if state is not None:
            yield row([current], [state.hexdigest()])

    return (
        messages.select(F.col("conv_id").cast("long"), "place", F.concat("role", F.lit(":"), "text").alias("line"))
        .repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "line")
        .mapInArrow(digest, "conv_id long, sha256 string")
    )
