"""Groups near-duplicate documents by the resemblance of their sets of word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm import hashing
from tidepool.llm.components import connected_components
from tidepool.llm.rows import KEY, document_rows, saved, text_rows

# Tables of up to so many identities, about 100 MB in memory, are sent to all tasks; larger ones are
# joined by a shuffle.
_MOST_SENT = 1_000_000
_LOWER = bytes(c + 32 if 0x41 <= c < 0x5B else c for c in range(256))


def _sent(identities: DataFrame, rows: int) -> DataFrame:
    """The same table, marked to be sent to all tasks if its `rows` are few enough: the texts or
    sketches it is joined with then stay where they are."""
    return F.broadcast(identities) if rows <= _MOST_SENT else identities


def _shingle_sets(texts: list[bytes], words: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text; fewer words than a shingle count as one."""
    for begin, end in hashing.chunks(texts):
        data = np.frombuffer(b"\n".join(texts[begin:end]).translate(_LOWER), dtype=np.uint8)
        starts, ends = hashing.word_spans(data)
        hashes = hashing.word_hashes(data, starts, ends)
        limits = np.searchsorted(starts, np.cumsum([0, *(len(t) + 1 for t in texts[begin:end])]))
        for low, high in zip(limits[:-1], limits[1:]):
            own = hashes[low:high]
            yield np.unique(hashing.windows(own, min(words, max(len(own), 1))))


def _sketches(documents: DataFrame, words: int, retained: int) -> DataFrame:
    """Per document its set's size and identity, and the `retained` smallest of its hashes."""
    schema = "id long, text_key long, n_shingles long, set_id long, sketch binary"

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                sizes, identities, smallest = [], [], []
                for hashes in _shingle_sets([t.encode() for t in part.column("text").to_pylist()], words):
                    whole = hashing.windows(hashes, max(len(hashes), 1)).view(np.int64)
                    sizes.append(len(hashes))
                    identities.append(int(whole[0]) if len(hashes) else None)
                    smallest.append(hashes[:retained].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), part.column("text_key"), pa.array(sizes, pa.int64()),
                     pa.array(identities, pa.int64()), pa.array(smallest, pa.binary())],
                    names=["id", "text_key", "n_shingles", "set_id", "sketch"],
                )

    return text_rows(documents).mapInArrow(sketch, schema)


def _postings(classes: DataFrame, run: int) -> DataFrame:
    """One row per run of `run` adjacent retained values: the keys of the inverted lists.

    Sets that resemble each other by 0.8 agree on such runs again and again, while a word pair
    found in most documents heads no list by itself. Sets of up to five values, where one
    difference can break every run of three, also give the runs of two.
    """
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [np.zeros(0, dtype=np.uint64)], []
            for data in batch.column("sketch").to_pylist():
                values = np.frombuffer(data, dtype=np.uint64)
                own = hashing.windows(values, min(run, len(values)))
                if run > 2 and 3 < len(values) < 6:
                    own = np.concatenate([own, hashing.windows(values, 2)])
                keys.append(own)
                counts.append(len(own))
            rows = np.repeat(np.arange(batch.num_rows), counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), batch.column("set_id").take(pa.array(rows))],
                names=["value", "set_id"],
            )

    return classes.select("set_id", "sketch").mapInArrow(post, "value long, set_id long")


def _least_share(percent: int, retained: int) -> float:
    """Six standard errors below `percent`: what a sketch of `retained` values must at least agree
    on. A pair that resembles each other by `percent` falls short once in a billion times."""
    share = percent / 100
    return share - 6 * (share * (1 - share) / retained) ** 0.5


def _meetings(classes: DataFrame, run: int) -> DataFrame:
    """`leader` and `set_id`: the sets of each inverted list, gathered under one of them.

    A list's leader is its set with the smallest identity. Sets that are alike share many lists,
    and most of these have the same leader, so they meet under a few leaders and not in every
    list. All sets under a leader share a list with it: unlike sets are not chained together.
    """
    # Grouped once by value, the lists serve both the search for leaders and the join with them.
    postings = _postings(classes, run).repartition("value")
    leaders = postings.groupBy("value").agg(F.min("set_id").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    met = postings.join(leaders.select("value", "leader"), "value").select("leader", "set_id").distinct()
    return saved(classes.sparkSession, met, "meetings")


def _near_leader(meetings: DataFrame, classes: DataFrame, retained: int, least: float) -> DataFrame:
    """Pairs of a set and its leader whose union sketch estimates at least `least`."""
    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for a, b in zip(batch.column("sketch_a").to_pylist(), batch.column("sketch_b").to_pylist()):
                values = np.concatenate([np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)])
                near.append(np.mean(np.unique(values, return_counts=True)[1][:retained] == 2) >= least)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    side = lambda name: classes.select(F.col("set_id").alias(name), F.col("sketch").alias(f"sketch_{name}"))
    pairs = meetings.filter("leader != set_id").select(F.col("leader").alias("a"), F.col("set_id").alias("b"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "sketch_a", "sketch_b").mapInArrow(
        estimate, "a long, b long"
    )


def _overlaps(sets: list[np.ndarray], often: int = 16) -> np.ndarray:
    """How many values each two sets have in common."""
    n, hashes, owners = len(sets), np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(hashes, kind="stable")
    hashes, owners = hashes[order], owners[order]
    columns = np.cumsum(np.diff(hashes, prepend=hashes[:1]) != 0)
    holders = np.bincount(columns)[columns]
    # The holders of a value lie side by side. Those of rare ones are paired by their distance.
    rare, rare_owners = columns[holders <= often], owners[holders <= often]
    pairs = [np.zeros(0, dtype=np.int64)]
    for apart in range(1, often):
        same = np.flatnonzero(rare[apart:] == rare[:-apart])
        pairs.append(rare_owners[same] * n + rare_owners[same + apart])
    shared = np.bincount(np.concatenate(pairs), minlength=n * n).reshape(n, n).astype(np.float32)
    shared += shared.T
    columns, owners = np.unique(columns[holders > often], return_inverse=True)[1], owners[holders > often]
    for low in range(0, int(columns.max(initial=-1)) + 1, 2048):
        begin, end = np.searchsorted(columns, [low, low + 2048])
        holds = np.zeros((n, 2048), dtype=np.float32)
        holds[owners[begin:end], columns[begin:end] - low] = 1
        shared += holds @ holds.T
    return shared


def _smallest_values(texts: DataFrame, words: int, known: int) -> DataFrame:
    """Per set its size and the `known` smallest of its hashes."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in hashing.slices(batches):
            sets = list(_shingle_sets([t.encode() for t in batch.column("text").to_pylist()], words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s[:known].tobytes() for s in sets], pa.binary())], names=["set_id", "size", "values"],
            )

    return texts.select("set_id", "text").mapInArrow(sketch, "set_id long, size long, values binary")


def _links_between(
    meetings: DataFrame, roots: DataFrame, values: DataFrame, percent: int, retained: int, every: bool, block: int, known: int,
) -> DataFrame:
    """Pairs of sets with different roots that may be links, from comparing all sets under a leader.

    The sets under a leader are dealt into blocks of about `block`, and every two blocks meet in
    one group. Sketches of `retained` values choose the pairs to look at, the `known` smallest
    `values` of each set judge them. That settles sets of no more values (`whole`), and then one link
    of each two roots is enough. Of the other pairs, the likeliest of each two roots is given, with
    `more` if there are others, or `every` one.
    """
    def compare(group: pa.Table) -> pa.Table:
        nodes, roots, sizes = (group.column(name).to_numpy() for name in ("set_id", "root", "size"))
        sets = [np.frombuffer(data, dtype=np.uint64) for data in group.column("values").to_pylist()]

        def alike(rows: np.ndarray, kept: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Pairs of the sets `rows` with different roots, and the share of their values they agree on."""
            shared = _overlaps([sets[i][:kept] for i in rows])
            lengths = np.minimum(sizes[rows], kept)
            share = shared / np.maximum(lengths[:, None], lengths)
            a, b = np.nonzero((share >= _least_share(percent, kept)) & (roots[rows][:, None] < roots[rows]))
            return rows[a], rows[b], shared[a, b]

        a, b, _ = alike(np.arange(len(sets)), retained)
        if len(a):
            a, b, shared = alike(np.unique([a, b]), known)
            whole = np.maximum(sizes[a], sizes[b]) <= known
            linked = 100 * shared >= percent * (sizes[a] + sizes[b] - shared)
            a, b, whole, shared = (x[~whole | linked] for x in (a, b, whole, shared))
            order = np.lexsort([-shared, ~whole, roots[b], roots[a]])
            a, b, whole = a[order], b[order], whole[order]
        else:
            whole = np.zeros(0, dtype=bool)
        first = np.ones(len(a), dtype=bool)
        first[1:] = (roots[a][1:] != roots[a][:-1]) | (roots[b][1:] != roots[b][:-1])
        settled = whole[first][np.cumsum(first) - 1]
        more = ~first & ~settled
        chosen = first | (more & every)
        return pa.table({
            "leader": np.full(chosen.sum(), group.column("leader")[0].as_py()), "a": nodes[a[chosen]],
            "b": nodes[b[chosen]], "whole": whole[chosen], "more": np.full(chosen.sum(), more.any() and not every),
        })

    rooted = meetings.join(roots.select(F.col("node").alias("set_id"), "root"), "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id")
    )
    apart = rooted.groupBy("leader").agg(
        F.ceil(F.count("*") / block).alias("blocks"), (F.min("root") < F.max("root")).alias("apart")
    ).filter("apart").select("leader", "blocks")
    spark = meetings.sparkSession
    members = saved(spark, rooted.join(apart, "leader"), "members")
    dealt = members.select(
        "leader", "set_id", "root", F.pmod(F.xxhash64("set_id"), "blocks").alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"),
    )
    dealt = _sent(dealt, members.agg(F.sum("blocks")).first()[0] or 0)
    return dealt.join(values, "set_id").groupBy(
        "leader", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    ).applyInArrow(compare, "leader long, a long, b long, whole boolean, more boolean")


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets resemble each other by `percent` or more.

    Texts of sets in no pair are left out where they are read, so that none of them is shuffled.
    """
    named = saved(texts.sparkSession, pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct(), "paired-sets")
    texts = texts.join(_sent(named, named.count()), "set_id", "left_semi")
    side = lambda name: texts.select(F.col("set_id").alias(name), F.col("text").alias(f"text_{name}"))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                a, b = (
                    _shingle_sets([t.encode() for t in part.column(name).to_pylist()], words)
                    for name in ("text_a", "text_b")
                )
                near = []
                for x, y in zip(a, b):
                    shared = len(x) + len(y) - len(np.union1d(x, y))
                    near.append(100 * shared >= percent * (len(x) + len(y) - shared))
                yield part.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "text_a", "text_b").mapInArrow(
        confirm, "a long, b long"
    )


def near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, retained: int = 64, run: int = 3, block: int = 1000,
    known: int = 512,
) -> DataFrame:
    """Group documents linked by shingle sets with 100 * intersection >= `percent` * union.

    Returns `id`, `text_key`, `n_shingles` and `component_id`, the smallest id reachable over
    links, for every input row. A-Z count as a-z. A text with fewer words than a shingle is one
    shingle; null texts and texts without words have an empty set and stand alone. A null id
    reads as the smallest integer.

    Documents of equal sets form one class, and only classes are compared. Of each, the
    `retained` smallest hashes are kept. Runs of them head inverted lists that propose pairs,
    the sketch of the union drops those too far apart, and the full sets decide. First each set
    meets only the leader of its lists, which joins large groups at once. Then all sets under a
    leader that are still apart are compared with each other in blocks of `block`, by their `known`
    smallest hashes.
    """
    spark, least = documents.sparkSession, _least_share(percent, retained)
    sketches = saved(spark, _sketches(documents, words, retained), "sketches")
    classes = saved(spark, sketches.filter("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.min_by("text_key", "id").alias("text_key"), F.first("sketch").alias("sketch")
    ), "classes")
    meetings = _meetings(classes, run)
    # Most documents share no list. What follows reads only those that do.
    met = saved(spark, meetings.select("set_id").distinct(), "met-sets")
    n_met = met.count()
    compared = saved(spark, classes.join(_sent(met, n_met), "set_id"), "compared-sets")
    named = compared.select("set_id", F.col("first_id").alias("id"), "text_key")
    texts = saved(spark, text_rows(documents).join(_sent(named, n_met), KEY).dropDuplicates(["set_id"]).select("set_id", "text"), "texts")
    values = saved(spark, _smallest_values(texts, words, known), "values")
    pairs = saved(spark, _near_leader(meetings, compared, retained, least), "candidates")
    links = saved(spark, _confirmed(pairs, texts, words, percent), "confirmed")
    for every in (False, True):
        roots = connected_components(spark, links)
        found = saved(
            spark, _links_between(meetings, roots, values, percent, retained, every, block, known), "possible-links"
        )
        undecided = saved(spark, found.filter("not whole").select("a", "b").distinct(), "undecided")
        confirmed = saved(spark, _confirmed(undecided, texts, words, percent), "confirmed")
        links = links.union(found.filter("whole").select("a", "b")).union(confirmed)
        meetings = meetings.join(found.filter("more").select("leader").distinct(), "leader", "left_semi")
        if meetings.isEmpty():
            break
    roots = connected_components(spark, links)
    members = classes.select("set_id", "first_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left"
    ).select("set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    components = members.join(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "root")
    return sketches.join(components.select("set_id", "component_id"), "set_id", "left").select(
        *KEY, "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def drop_near_duplicates(documents: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows that repeat both id and text leave one row.
    """
    kept = near_duplicate_groups(documents, **options).filter("id = component_id").select(*KEY).distinct()
    return document_rows(documents).join(kept, KEY).dropDuplicates(KEY).select("document.*")
