"""Redact personal data (PII) and the terms that disclose it, using only built-in Spark functions.

Follows Sánchez and Batet (2016). An entity c has information content IC(c) = -log p(c), and its pointwise
mutual information with a term t is PMI(c; t) = log(p(c | t) / p(c)). The term's disclosure is PMI / IC,
which is 1 if the term fully identifies the entity. Probabilities are relative document frequencies, and a
term co-occurs with an entity in every document that contains both, at any distance. Terms inside an
entity, such as the name in an address, are counted like any other.

A disclosive term is redacted in every document, including those that do not mention the entity. It is
generalised to its prefix if that form is itself below the threshold, and removed otherwise.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    desc,
    explode_outer,
    get,
    isnull,
    length,
    lit,
    log,
    lower,
    pmod,
    sort_array,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from shelfwatch.llm.corpus import row_key, text_or_empty, texts
from shelfwatch.llm.expressions import TERM_PATTERN, distinct_terms, let, lookup_sorted
from shelfwatch.llm.identifiers import (
    DETECTORS,
    Detector,
    covered_ends,
    find_entity_spans,
    find_match_spans,
    replace_spans,
)
from shelfwatch.llm.near_copies import cluster_near_duplicates
from shelfwatch.operators.ordered import top_per_group
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import repartition_if_small, materialize_to_parquet

REMOVED = "[REMOVED]"

# Terms are prefiltered against the lookup keys' hash buckets before any shuffle. This caps that broadcast's size.
_HASH_SLOTS = 2**22


class RedactionPolicy(NamedTuple):
    """The entity types to redact and the thresholds for redacting a term.

    A term must co-occur with an entity in `min_contexts` distinct texts, counting each near-duplicate group
    once. Otherwise every rare word in a text with an address, or in its duplicates, would appear to disclose it.
    Texts are near duplicates if the fraction of word shingles they share is at least `copy_overlap`.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.95
    min_contexts: int = 2
    stem_length: int = 3
    copy_overlap: float = 0.5


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Return every row of `docs` with `text` redacted, plus the `spans` replaced in the original text.

    A span has `kind` (a detector kind or "term"), `start`, `end` and `replacement`. Null and empty texts are
    unchanged and have no spans. Duplicate rows are preserved, and each counts as a document. Other columns
    pass through, except an existing `spans` column.
    """
    text = coalesce("row.text", lit(""))
    redactions = col("hidden")
    keyed_df = repartition_if_small(docs).select(
        row_key().alias("key"), struct("*").alias("row")
    )
    term_spans = find_match_spans(
        when(redactions.isNotNull(), text).otherwise(""),
        TERM_PATTERN,
        "term",
        len(policy.detectors),
    )
    disclosive_spans = F.filter(
        term_spans,
        lambda span: lookup_sorted(redactions, lower(span["value"])).isNotNull(),
    )

    def drop_covered_terms(spans: Column) -> Column:
        def should_keep(ends: Column, span: Column, i: Column) -> Column:
            return (span["kind"] != "term") | (span["end"] > get(ends, i))

        return let(
            covered_ends(spans),
            lambda ends: F.filter(spans, lambda span, i: should_keep(ends, span, i)),
        )

    def add_replacement(span: Column) -> Column:
        tag = concat(lit("["), upper(span["kind"]), lit("]"))
        replacement = when(
            span["kind"] == "term", lookup_sorted(redactions, lower(span["value"]))
        ).otherwise(tag)
        span_fields = (span[name].alias(name) for name in ("kind", "start", "end"))
        return struct(*span_fields, replacement.alias("replacement"))

    spans_to_redact = let(
        sort_array(concat(find_entity_spans(text, policy.detectors), disclosive_spans)),
        drop_covered_terms,
    )
    # The number of rows with disclosive terms grows with the corpus, so never broadcast them.
    annotated_df = keyed_df.join(
        _find_terms_to_redact(docs, policy).hint("shuffle_hash"), "key", "left"
    )
    annotated_df = annotated_df.select(
        "row", transform(spans_to_redact, add_replacement).alias("spans")
    )
    redacted_df = annotated_df.withColumn(
        "text", replace_spans(col("row.text"), col("spans"))
    )
    columns = {
        name: redacted_df.row[name] for name in docs.columns if name.lower() != "spans"
    } | {"text": redacted_df.text}
    return redacted_df.select(
        *(column.alias(name) for name, column in columns.items()), "spans"
    )


def find_disclosive_terms(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each lower-cased `term` that reaches the disclosure threshold for any entity, and its `replacement`."""
    disclosive_forms = materialize_to_parquet(
        _find_disclosive_forms(docs, policy).toDF("term")
    )
    stem = _stem(col("term"), policy)
    return (
        disclosive_forms.filter(~col("term").endswith("*"))
        .join(
            disclosive_forms.toDF("telling_stem"), stem == col("telling_stem"), "left"
        )
        .select(
            "term",
            coalesce(when(isnull("telling_stem"), stem), lit(REMOVED)).alias(
                "replacement"
            ),
        )
    )


def _find_terms_to_redact(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the `key` of each row with disclosive terms, and its sorted (term, replacement) pairs in `hidden`."""
    replacements = materialize_to_parquet(find_disclosive_terms(docs, policy))
    keyed_df = texts(docs).select(row_key().alias("key"), "text")
    terms = keyed_df.select(
        "key", explode_outer(distinct_terms(text_or_empty())).alias("term")
    )
    entry = struct(col("term").alias("key"), col("replacement").alias("value"))
    redactions = sort_array(collect_set(entry)).alias("hidden")
    return materialize_to_parquet(
        _prefilter_rows(terms, replacements, "term")
        .join(replacements, "term")
        .groupBy("key")
        .agg(redactions)
    )


def _find_disclosive_forms(docs: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return each `form` (term or stem) that meets both the support and disclosure thresholds for some entity."""
    information_content = log(lit(docs.count()) / col("with_entity"))

    def is_disclosive(cooccurrence_count: Column) -> Column:
        pmi = information_content + log(cooccurrence_count / col("with_form"))
        return (information_content > 0) & (
            pmi >= policy.max_disclosure * information_content
        )

    corpus = texts(docs).select(
        xxhash64(text_or_empty()).alias("content"), text_or_empty().alias("text")
    )
    mentions, entity_texts = _build_entity_evidence(corpus, policy)
    forms = materialize_to_parquet(_count_forms(entity_texts, corpus, policy))
    # Prune pairs where the form would not be disclosive even if it occurred in all of the entity's documents.
    cooccurrences = _find_cooccurrences(
        mentions, forms, is_disclosive(col("with_entity")), policy
    )
    return (
        cooccurrences.groupBy("entity", "form", "with_entity", "with_form")
        .agg(
            F.sum("copies").alias("together"), count_distinct("group").alias("contexts")
        )
        .filter(
            (col("contexts") >= policy.min_contexts) & is_disclosive(col("together"))
        )
        .select("form")
        .distinct()
    )


def _build_entity_evidence(
    corpus: DataFrame, policy: RedactionPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return mentions of entities with enough support, tagged by near-duplicate `group`, and their distinct texts."""
    # Clustering near duplicates can only reduce support, so prune first with each text as its own group.
    candidates = _filter_by_min_support(
        _extract_mentions(corpus, policy).withColumn("group", col("content")), policy
    )
    entity_texts = _prefilter_rows(corpus, candidates, "content").dropDuplicates(
        ["content"]
    )
    entity_texts = materialize_to_parquet(
        entity_texts.join(candidates, "content", "left_semi")
    )
    groups = cluster_near_duplicates(entity_texts, policy.copy_overlap)
    mentions = _filter_by_min_support(
        candidates.select("entity", "content", "copies").join(groups, "content"), policy
    )
    return mentions, entity_texts.join(mentions, "content", "left_semi")


def _extract_mentions(corpus: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return one row per `entity` hash and `content` hash that mentions it, with the text's row count in `copies`."""

    def hash_entity(span: Column) -> Column:
        canonical_values = (
            when(span["kind"] == d.kind, d.canonical(span["value"]))
            for d in policy.detectors
        )
        return xxhash64(span["kind"], coalesce(*canonical_values))

    entities = array_distinct(
        transform(find_entity_spans(col("text"), policy.detectors), hash_entity)
    )
    mentions = corpus.select("content", explode_outer(entities).alias("entity")).filter(
        "entity IS NOT NULL"
    )
    return mentions.groupBy("entity", "content").agg(count("*").alias("copies"))


def _filter_by_min_support(mentions: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Keep mentions of entities found in at least `min_contexts` groups, adding document frequency as `with_entity`.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one of them is kept.
    """
    mentions = materialize_to_parquet(mentions)
    digest = struct(
        F.sum(col("content").cast("decimal(38, 0)")), bit_xor(xxhash64("content"))
    )
    entities = (
        mentions.groupBy("entity")
        .agg(
            F.sum("copies").alias("with_entity"),
            count_distinct("group").alias("contexts"),
            digest.alias("texts"),
        )
        .filter(col("contexts") >= policy.min_contexts)
        .groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
    )
    return materialize_to_parquet(
        mentions.join(prepare_for_skew_join(entities.drop("texts")), "entity")
    )


def _count_forms(
    entity_texts: DataFrame, corpus: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return each recurring `form` per `content` in `entity_texts`, with corpus document frequency in `with_form`."""
    form = explode_outer(_extract_forms(col("text"), policy)).alias("form")
    text_forms = materialize_to_parquet(
        repartition_if_small(entity_texts).select("content", form)
    )
    frequencies = (
        _prefilter_rows(corpus.select(form), text_forms, "form")
        .groupBy("form")
        .agg(count("*").alias("with_form"))
    )
    return text_forms.join(
        prepare_for_skew_join(
            frequencies.filter(col("with_form") >= policy.min_contexts)
        ),
        "form",
    )


def _find_cooccurrences(
    mentions: DataFrame, forms: DataFrame, is_candidate: Column, policy: RedactionPolicy
) -> DataFrame:
    """Return a row per text and entity-form pair in it, for pairs that may meet the support and disclosure thresholds.

    Such a pair co-occurs in at least `min_contexts` texts, so it is still found if `min_contexts - 1` are deferred.
    To limit join fan-out, each entity defers its texts with the most entities, such as directories. Those texts are
    then checked only for pairs already found elsewhere.
    """
    entity_counts = mentions.groupBy("content").agg(count("*").alias("crowd"))
    mentions_with_counts = mentions.join(
        prepare_for_skew_join(entity_counts), "content"
    )
    order_by = [desc("crowd"), "content"]
    deferred_df = materialize_to_parquet(
        top_per_group(
            mentions_with_counts, ["entity"], order_by, policy.min_contexts - 1
        ).drop("crowd", "place")
    )
    pairs = materialize_to_parquet(
        mentions.join(deferred_df, ["entity", "content"], "left_anti")
        .join(forms, "content")
        .filter(is_candidate)
    )
    deferred_candidates = prepare_for_skew_join(
        pairs.select("entity", "form").distinct()
    ).join(deferred_df, "entity")
    return pairs.unionByName(deferred_candidates.join(forms, ["content", "form"]))


def _prefilter_rows(df: DataFrame, lookup_df: DataFrame, key_col: str) -> DataFrame:
    """Drop most rows whose `key_col` is not in `lookup_df`, without shuffling `df`. False positives can remain."""
    bucket = pmod(xxhash64(key_col), lit(_HASH_SLOTS))
    return df.join(
        broadcast(lookup_df.select(bucket.alias("slot")).distinct()),
        bucket == col("slot"),
        "left_semi",
    )


def _extract_forms(text: Column, policy: RedactionPolicy) -> Column:
    """Return the distinct terms and stems of a text."""

    def append_stems(terms: Column) -> Column:
        return concat(
            terms,
            array_compact(
                array_distinct(transform(terms, lambda term: _stem(term, policy)))
            ),
        )

    return let(distinct_terms(text), append_stems)


def _stem(term: Column, policy: RedactionPolicy) -> Column:
    """Return the term's first `stem_length` characters followed by "*", or null if the term is no longer than that."""
    return when(
        length(term) > policy.stem_length,
        concat(substring(term, 1, policy.stem_length), lit("*")),
    )
