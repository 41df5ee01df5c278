"""Quality rules: text statistics and a robust test for documents unlike others of their source."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.rows import BLANKS, KEY, bind, document_rows, saved

SYMBOLS = "[^#*$%&|<>]+"
FEATURES = ["length", "word_length", "symbols", "line_repeats", "word_repeats"]
# Smallest standard deviation taken for each feature: below it, differences mean nothing.
LEAST_SPREAD = [0.5, 0.25, 0.05, 0.25, 0.125]


def _words(text: Column) -> Column:
    trimmed = F.trim(text, F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+"))


def _repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that the text holds more than once.

    Texts whose window hashes all differ have none. In the others each window becomes one
    number, hash above and position below, so that sorting puts equal windows side by side;
    their words are compared, so a chance collision counts for nothing.
    """
    last = F.size(words) - 3
    hashes = F.transform(
        F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    )

    def covered(hashes: Column) -> Column:
        bits = F.length(F.bin(last + 1))
        codes = F.transform(
            hashes,
            lambda h, i: F.call_function("shiftleft", F.call_function("shiftright", h, bits), bits).bitwiseOR(i),
        )
        position = lambda code: F.call_function(
            "shiftrightunsigned", F.call_function("shiftleft", code, 64 - bits), 64 - bits
        ).cast("int")

        def same(a: Column, b: Column) -> Column:
            p, q = position(a), position(b)
            alike = F.call_function("shiftright", a, bits) == F.call_function("shiftright", b, bits)
            for k in range(3):
                alike = alike & (F.get(words, p + k) == F.get(words, q + k))
            return F.coalesce(alike, F.lit(False))

        def starts(codes: Column) -> Column:
            repeated = F.filter(codes, lambda code, i: same(code, F.get(codes, i - 1)) | same(code, F.get(codes, i + 1)))
            return F.transform(repeated, position)

        return F.size(F.array_distinct(F.flatten(F.transform(
            bind(F.sort_array(codes), starts), lambda p: F.array(p, p + 1, p + 2)
        ))))

    return F.when(F.size(words) < 4, F.lit(0)).otherwise(
        bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))
    )


def text_statistics(text: Column) -> Column:
    """Counts of a text as one struct; a null text counts as an empty one.

    `word_chars` are characters in words, `n_symbols` characters of `#*$%&|<>`, `n_dup_lines`
    lines with a word that equal an earlier line, `n_repeat_words` words in repeated 3-word windows.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.ltrim(line, F.lit(BLANKS)) != "")
    return bind(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words(words).cast("long").alias("n_repeat_words"),
    ))


def _features(s: Column) -> list[Column]:
    """The statistics on scales where ordinary documents spread about evenly around a centre."""
    per_word = lambda name: s[name] / F.greatest(s["n_words"], F.lit(1))
    return [
        F.log1p(s["n_words"].cast("double")),
        per_word("word_chars"),
        F.sqrt(per_word("n_symbols")),
        F.log1p(s["n_dup_lines"].cast("double")),
        F.sqrt(per_word("n_repeat_words")),
    ]


def _chi_square_share(x: float, freedom: int) -> float:
    """Share of a chi-square distribution with an odd number of degrees of freedom up to `x`."""
    term, total = math.sqrt(2 * x / math.pi) * math.exp(-x / 2), 0.0
    for k in range(3, freedom + 2, 2):
        total, term = total + term, term * x / k
    return math.erf(math.sqrt(x / 2)) - total


def _chi_square_quantile(share: float, freedom: int) -> float:
    """The value that a `share` of a chi-square distribution does not exceed."""
    low, high = 0.0, 1000.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_share(middle, freedom) < share else (low, middle)
    return high


def _with_whitening(estimates: DataFrame) -> DataFrame:
    """Replace covariances `c_i_j` by the inverse `w_i_j` of their Cholesky factor."""
    n = len(FEATURES)
    c = lambda i, j: F.coalesce(F.col(f"c_{i}_{j}"), F.lit(0.0)) + (LEAST_SPREAD[i] ** 2 if i == j else 0.0)
    total = lambda terms: sum(terms, F.lit(0.0))
    for i in range(n):
        for j in range(i):
            estimates = estimates.withColumn(
                f"l_{i}_{j}",
                (c(i, j) - total(F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}") for k in range(j))) / F.col(f"l_{j}_{j}"),
            )
        estimates = estimates.withColumn(
            f"l_{i}_{i}", F.sqrt(F.greatest(c(i, i) - total(F.col(f"l_{i}_{k}") ** 2 for k in range(i)), F.lit(1e-6)))
        )
    for i in range(n):
        estimates = estimates.withColumn(f"w_{i}_{i}", 1 / F.col(f"l_{i}_{i}"))
        for j in reversed(range(i)):
            estimates = estimates.withColumn(
                f"w_{i}_{j}",
                -total(F.col(f"l_{i}_{k}") * F.col(f"w_{k}_{j}") for k in range(j, i)) / F.col(f"l_{i}_{i}"),
            )
    return estimates.select(
        "peers", *[f"m_{i}" for i in range(n)], *[f"w_{i}_{j}" for i in range(n) for j in range(i + 1)]
    )


def _distances(features: DataFrame, estimates: DataFrame) -> DataFrame:
    """Squared Mahalanobis distance of every document from the centre of its peers."""
    squared = F.lit(0.0)
    for i in range(len(FEATURES)):
        squared = squared + sum(
            (F.col(f"w_{i}_{j}") * (F.col(FEATURES[j]) - F.col(f"m_{j}")) for j in range(i + 1)), F.lit(0.0)
        ) ** 2
    return features.join(estimates, "peers").select(*features.columns, squared.alias("distance"))


def _robust_estimates(spark: SparkSession, features: DataFrame, share: float, steps: int) -> DataFrame:
    """Minimum-covariance-determinant estimates of centre `m_i` and scatter `c_i_j` for each group of
    `n` peers.

    Starts from medians and quartile ranges. Each step keeps the `share` of documents nearest
    to the centre and takes mean and covariance from them alone, which never raises the
    determinant. As the nearest spread less than all, their covariance is scaled to that of a
    normal distribution. Every aggregate is a bounded sketch or a sum, so a group of any size is
    combined inside tasks first. The tables with one row per group are written, so that Spark
    knows their size and sends them to the documents where it is small.
    """
    n = len(FEATURES)
    scale = share / _chi_square_share(_chi_square_quantile(share, n), n + 2)
    quartiles = features.groupBy("peers").agg(
        *[F.percentile_approx(x, [0.25, 0.5, 0.75]).alias(f"q_{i}") for i, x in enumerate(FEATURES)]
    )
    estimates = quartiles.select(
        "peers",
        *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in range(n)],
        *[
            (((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.349) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
            for i in range(n) for j in range(i + 1)
        ],
    )
    for _ in range(steps):
        distances = _distances(features, saved(spark, _with_whitening(estimates), "peer-estimates"))
        nearest = saved(spark, distances.groupBy("peers").agg(
            F.percentile_approx("distance", share).alias("radius"), F.count("*").alias("n")
        ), "peer-radii")
        estimates = distances.join(nearest, "peers").filter("distance <= radius").groupBy("peers").agg(
            F.first("n").alias("n"), *[F.avg(x).alias(f"m_{i}") for i, x in enumerate(FEATURES)],
            *[
                (scale * F.covar_pop(FEATURES[i], FEATURES[j])).alias(f"c_{i}_{j}")
                for i in range(n) for j in range(i + 1)
            ],
        )
    return saved(spark, estimates, "peer-estimates")


def _pulled_to_language(estimates: DataFrame, sources: DataFrame, prior: int) -> DataFrame:
    """The estimates of each source, averaged with those of its language, which weigh as much as
    `prior` documents of the source."""
    weight = F.col("n") / (F.col("n") + prior)
    values = [c for c in estimates.columns if c not in ("peers", "n")]
    general = estimates.select(F.col("peers").alias("language"), *[F.col(c).alias(f"general_{c}") for c in values])
    return estimates.join(sources, "peers").join(general, "language").select(
        "peers", *[(weight * F.col(c) + (1 - weight) * F.col(f"general_{c}")).alias(c) for c in values]
    )


def quality_report(
    documents: DataFrame, ordinary: float = 0.999, share: float = 0.75, steps: int = 3, prior: int = 100
) -> DataFrame:
    """Statistics and verdict of every document: `doc_id`, its key, the statistics, `base_failed`, `kept`.

    A document fails outright with under 50 words or with more than half of its words in
    repeated 3-word windows. Any other is compared with its peers, the documents of its
    language and source (null is a value of its own): it is rejected if its transformed
    statistics lie further from their robust centre, in squared Mahalanobis distance, than the
    share `ordinary` of normally distributed ones would. Centre and scatter of a source lean
    towards those of its language, which count like `prior` more documents: the smaller a source,
    the more. Documents that fail outright take no part in the estimates.
    """
    spark, cutoff = documents.sparkSession, _chi_square_quantile(ordinary, len(FEATURES))
    words, repeats = F.col("statistics.n_words"), F.col("statistics.n_repeat_words")
    measured = saved(spark, document_rows(documents).select(
        F.col("document.doc_id").alias("doc_id"), *KEY,
        F.coalesce(F.col("document.lang").cast("string"), F.lit("\0")).alias("lang"),
        F.coalesce(F.col("document.source").cast("string"), F.lit("\0")).alias("source"),
        text_statistics(F.col("document.text")).alias("statistics"),
    ).withColumn("base_failed", (words < 50) | (100 * repeats > 50 * words)), "text-statistics")
    grouped = measured.withColumns({
        "peers": F.to_json(F.struct("lang", "source")), "language": F.to_json(F.struct("lang")),
        **{name: x for x, name in zip(_features(F.col("statistics")), FEATURES)},
    })
    candidates = grouped.filter("not base_failed")
    estimates = _robust_estimates(
        spark, candidates.select(F.explode(F.array("peers", "language")).alias("peers"), *FEATURES), share, steps
    )
    sources = candidates.select("peers", "language").distinct()
    leaning = saved(spark, _with_whitening(_pulled_to_language(estimates, sources, prior)), "peer-estimates")
    judged = _distances(candidates, leaning)
    failed = grouped.filter("base_failed").withColumn("distance", F.lit(None).cast("double"))
    return judged.unionByName(failed).select(
        "doc_id", *KEY, "statistics.*", "base_failed",
        (~F.col("base_failed") & F.coalesce(F.col("distance") <= cutoff, F.lit(False))).alias("kept"),
        "distance",
    )


def drop_low_quality(documents: DataFrame, **options) -> DataFrame:
    """The documents that `quality_report` keeps, with all their columns."""
    rejected = quality_report(documents, **options).filter("not kept").select(*KEY).distinct()
    return document_rows(documents).join(rejected, KEY, "left_anti").select("document.*")
