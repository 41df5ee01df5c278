"""The corpus jobs over a folder of tables: each applies one operator to all documents.

Results carry counts and digests (SHA-256 of the remaining text, of span lists and the like)
in place of the texts, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.decontamination import find_benchmark_matches
from tidepool.llm.line_dedup import drop_shared_lines
from tidepool.llm.merge_encoding import decode_documents, encode_documents
from tidepool.llm.near_dedup import near_duplicate_groups
from tidepool.llm.packing import pack_documents
from tidepool.llm.passage_dedup import drop_repeated_passages
from tidepool.llm.personal_data import KINDS, find_personal_data, labelled_sample, train_tagger
from tidepool.llm.quality import quality_report
from tidepool.llm.rows import NULL_ID
from tidepool.llm.secrets import BASE_KINDS, find_secrets
from tidepool.llm.spans import as_text, of_kinds
from tidepool.llm.suffix_dedup import drop_repeated_strings
from tidepool.llm.token_counts import count_tokens
from tidepool.llm.whitening import fit_whitening, whiten


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")


def _id(name: str) -> Column:
    return F.when(F.col(name) != NULL_ID, F.col(name)).alias("doc_id" if name == "id" else name)


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens per document, to plan a training budget."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(_documents(spark, root), model).select("document.doc_id", "n_tokens")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 20 words that occur earlier."""
    return drop_repeated_passages(_documents(spark, root)).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """Which documents quote which benchmark items, and how many of their words do."""
    benchmark = spark.read.parquet(f"{root}/benchmark.parquet")
    return find_benchmark_matches(_documents(spark, root), benchmark).select(
        "document.doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def _count(spans: str, kind: str) -> Column:
    return F.size(of_kinds(F.col(spans), [kind])).cast("long").alias(f"n_{kind}")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials per document: counts of the known forms and the place of every find."""
    return find_secrets(_documents(spark, root), os.environ["TOKENIZER_DIR"]).select(
        "document.doc_id", *[_count("spans", kind) for kind in BASE_KINDS],
        F.sha2(as_text(of_kinds(F.col("spans"), BASE_KINDS)), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def string_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without strings of 400 bytes that occur anywhere else."""
    return drop_repeated_strings(_documents(spark, root)).select(
        "document.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every token of every document lies in training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, root), os.environ["TOKENIZER_DIR"]).drop("ids")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of well-formed data and the place of every find."""
    documents = _documents(spark, root)
    return find_personal_data(documents, train_tagger(labelled_sample(documents))).select(
        "document.doc_id", *[_count("spans", kind) for kind in KINDS],
        F.sha2(as_text(of_kinds(F.col("spans"), KINDS)), 256).alias("base_sha256"),
        as_text(F.col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality_report(spark.read.parquet(f"{root}/documents.parquet")).drop("id", "text_key")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without lines that belong to an earlier one."""
    return drop_shared_lines(_documents(spark, root)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates of every document, by shingles of two words."""
    groups = near_duplicate_groups(_documents(spark, root), words=2)
    return groups.select(
        _id("id"), "n_shingles", _id("component_id"), (F.col("id") == F.col("component_id")).alias("kept")
    )


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """The token ids of every document, the text they decode to, and whether the library agrees."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(_documents(spark, root), model).select(
        F.col("document.doc_id").alias("doc_id"), "n_tokens", "ids", "agrees"
    )
    return decode_documents(encoded, model).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"), "agrees"
    )


def embedding_whitening(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding on the eight directions of largest variance, scaled to variance 1."""
    embeddings = spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding")
    fitted = fit_whitening(embeddings)
    shares = F.lit([float(share) for share in fitted.explained] if fitted else [0.0])
    return whiten(embeddings, fitted).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n if fitted else 0).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(fitted.identity_error if fitted else 0.0).alias("identity_error"),
    )
