"""Predefined corpus queries. Each runs one operator with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from shelfwatch.llm.corpus import is_held_out, read_corpus
from shelfwatch.llm.identifiers import DETECTORS
from shelfwatch.llm.mixing import cyclic_weights, plan_mix
from shelfwatch.llm.packing import END_ID, SEQUENCE_LENGTH, pack_pieces
from shelfwatch.llm.quality_classifier import score_quality
from shelfwatch.llm.quality_rules import apply_quality_rules
from shelfwatch.llm.sanitising import sanitise
from shelfwatch.llm.simhash import find_near_duplicate_groups
from shelfwatch.llm.suffix_dedup import remove_duplicate_substrings
from shelfwatch.llm.tokens import tokenize_documents, tokenizer_path

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_COPIES = 2
MIN_QUALITY_SCORE = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a data mix 1.5 times the size of the corpus."""
    plan_df = plan_mix(
        read_corpus(spark, data_dir),
        cyclic_weights(SOURCE_WEIGHTS),
        MIX_SHARE,
        MAX_COPIES,
    )
    n_sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, excluding held-out labels from training."""
    scores = score_quality(
        read_corpus(spark, data_dir),
        read_corpus(spark, data_dir, "labels").filter(~is_held_out()),
    )
    predicted = (col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII and disclosive term spans, with per-kind counts and a digest of the PII spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return sanitise(read_corpus(spark, data_dir).select("doc_id", "text")).select(
        "doc_id",
        *(count_spans(detector.kind) for detector in DETECTORS),
        sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "term")), 256
        ).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    chunks = tokenize_documents(
        read_corpus(spark, data_dir), tokenizer_path(), END_ID, SEQUENCE_LENGTH
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the rules as calibrated for its language."""
    result_df = apply_quality_rules(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return result_df.select(
        "doc_id",
        *metric_cols,
        "base_failed",
        "kept",
        "severity",
        "worst_rule",
        "tolerance",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document duplicates earlier documents, and a digest of the deduplicated text."""
    return remove_duplicate_substrings(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )
