"""Turn raw documents into packed training sequences: filter, deduplicate, redact PII, mix and pack.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory, and processes the full
output of the previous stage. All but the last return the `documents` columns and ignore any others.
See the operators' docstrings for null and duplicate handling. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from shelfwatch.llm.corpus import DOCUMENT_COLUMNS, read_corpus
from shelfwatch.llm.mixing import apply_mix, cyclic_weights, plan_mix
from shelfwatch.llm.packing import END_ID, SEQUENCE_LENGTH, pack_pieces
from shelfwatch.llm.quality_rules import apply_quality_rules
from shelfwatch.llm.queries import MAX_COPIES, MIX_SHARE, SOURCE_WEIGHTS
from shelfwatch.llm.sanitising import sanitise
from shelfwatch.llm.simhash import drop_near_duplicates
from shelfwatch.llm.tokens import tokenize_documents, tokenizer_path
from shelfwatch.runtime import materialize_to_parquet


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all those with null or empty text."""
    evaluated = apply_quality_rules(
        docs, read_corpus(spark, sf_dir, "labels"), carry=DOCUMENT_COLUMNS
    )
    return evaluated.filter("kept").select(*DOCUMENT_COLUMNS)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and terms that reveal it, and recompute `n_chars` for modified documents."""
    n_chars = when(size("spans") > 0, length("text")).otherwise(col("n_chars"))
    return (
        sanitise(docs.select(*DOCUMENT_COLUMNS))
        .withColumn("n_chars", n_chars)
        .drop("spans")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the target source mix. Each document appears zero to two times and keeps its id."""
    docs = docs.select(*DOCUMENT_COLUMNS)
    return apply_mix(
        docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), MIX_SHARE, MAX_COPIES)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position; see `packing.assemble_sequences`."""
    return pack_pieces(
        tokenize_documents(docs, tokenizer_path(), END_ID, SEQUENCE_LENGTH)
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii", hide_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing each result as Parquet on shared storage."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
