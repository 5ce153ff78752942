"""Test PII detection against reference regular expressions, and the redaction of disclosive terms.

All names, addresses and numbers here are synthetic test data.
"""

import hashlib
import math
import random
import re
from collections import defaultdict

from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.identifiers import DETECTORS, Detector
from shelfwatch.llm.queries import personal_data_spans
from shelfwatch.llm.sanitising import RedactionPolicy, sanitise, find_disclosive_terms
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_executed_plan,
    prose,
    with_clashing_columns,
)
from tests.llm.plain import IDENTIFIERS, reference_spans


def test_spans_match_reference_patterns_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "_",
        "@",
        "x.y",
        "a@b.c",
        ".",
        " ",
        "-",
        "+",
        "+1 (555) 010",
        "1",
        "25.",
        "300",
        "1.2.3",
        "00",
        "😀",
    ]
    fragments += ["4111 1111 1111 1111", "0000000000", "\n"]
    records = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 40)))) for n in range(1500)
    ]
    actual = sanitise(
        documents(spark, records), RedactionPolicy(min_contexts=10**6)
    ).collect()
    assert {row.doc_id: [span[:3] for span in row.spans] for row in actual} == {
        n: reference_spans(t) for n, t in records
    }
    assert {span.kind for row in actual for span in row.spans} == set(IDENTIFIERS)


def test_query_digests_match_reference_spans(spark, medium_dir):
    texts = dict(rows(read_corpus(spark, medium_dir), "doc_id", "text"))
    result_df = personal_data_spans(spark, medium_dir)
    actual = result_df.collect()
    assert sorted(row.doc_id for row in actual) == list(texts)
    for row in actual:
        spans = reference_spans(texts[row.doc_id])
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in IDENTIFIERS
        )
        assert set(serialised_spans) <= set(row.spans.split(",")) and bool(
            row.spans
        ) == bool(spans)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


def test_disclosive_terms_are_generalised_or_removed_in_all_documents(spark):
    spellings = ["pat@example.org", "Pat@Example.org"]
    pii_rows = [
        (n, f"{prose(n, 30)} the Kaloqu {spellings[n % 2]} Xylof {prose(-n, 30)}")
        for n in range(12)
    ]
    unrelated_rows = [(100 + n, f"the {prose(100 + n)}") for n in range(150)]
    term_only_rows = [(50, "Ask the KALOQU about xylof.")]
    sanitised = dict(
        rows(
            sanitise(documents(spark, pii_rows + unrelated_rows + term_only_rows)),
            "doc_id",
            "text",
        )
    )
    assert all(" the kal* [EMAIL] [REMOVED] " in sanitised[n] for n in range(12))
    assert sanitised[50] == "Ask the kal* about [REMOVED]."
    assert all(sanitised[n] == text for n, text in unrelated_rows)


def test_threshold_applies_to_fraction_of_information_disclosed(spark):
    """The condition is in 4 of 64 texts (4 bits) and in half of those that name the drug (3 of the 4 bits)."""
    records = [
        (n, f"w{n} " + "zorbitis " * (n < 4) + "curamil" * (n < 8)) for n in range(64)
    ]
    detectors = (*DETECTORS, Detector("condition", "zorbitis"))
    for threshold, expected_drug in [(0.74, "[REMOVED]"), (0.76, "curamil")]:
        sanitised = dict(
            rows(
                sanitise(
                    documents(spark, records), RedactionPolicy(detectors, threshold)
                ),
                "doc_id",
                "text",
            )
        )
        assert (sanitised[0], sanitised[5]) == (
            f"w0 [CONDITION] {expected_drug}",
            f"w5 {expected_drug}",
        )


def test_exact_duplicates_count_as_one_context(spark):
    records = [(n, "unheardof 192.0.2.7 wording") for n in range(30)] + [
        (100 + n, prose(n)) for n in range(60)
    ]
    assert rows(sanitise(documents(spark, records)).where("doc_id = 0"), "text") == [
        ("unheardof [IP] wording",)
    ]


def test_name_is_redacted_regardless_of_distance_from_email(spark):
    distant_rows = [(n, f"Xylof {prose(n, 300)} pat@example.org") for n in range(10)]
    mixed_rows = [
        (20 + n, f"Quenby {prose(20 + n, 300 if n < 4 else 3)} kim@example.net")
        for n in range(10)
    ]
    unrelated_rows = [(100 + n, prose(100 + n, 300)) for n in range(100)]
    sanitised = dict(
        rows(
            sanitise(
                documents(
                    spark,
                    distant_rows + mixed_rows + unrelated_rows + [(50, "Ask Xylof.")],
                )
            ),
            "doc_id",
            "text",
        )
    )
    assert all(
        sanitised[n].startswith("[REMOVED] ") and sanitised[n].endswith(" [EMAIL]")
        for n, _ in distant_rows + mixed_rows
    )
    assert sanitised[50] == "Ask [REMOVED]."


def test_near_duplicates_count_as_one_context(spark):
    near_duplicates = [
        (n, f"Xylof unheardof {prose(1)} edit{n} 192.0.2.7 wording") for n in range(30)
    ]
    records = near_duplicates + [(100 + n, prose(100 + n)) for n in range(60)]
    assert rows(find_disclosive_terms(documents(spark, records))) == []
    terms_df = find_disclosive_terms(
        documents(spark, records + [(50, "Xylof has 192.0.2.7")])
    )
    assert {row.term for row in terms_df.collect()} == {
        "xylof",
        *"192.0.2.7".split("."),
    }


def test_disclosive_terms_match_brute_force_reference(spark):
    rng = random.Random(0)

    def make_text(n_people):
        people = rng.sample(range(40), n_people)
        tokens = [
            token
            for k in people
            for token in (f"n{k}", f"u{k}@ex.org")
            if rng.random() < 0.8
        ]
        tokens += [f"w{k}" for k in rng.sample(range(99), 12)]
        return (" " * 30).join(rng.sample(tokens, len(tokens)))

    texts = [make_text(n % 3) for n in range(90)] + [make_text(30), make_text(20)]
    records = list(enumerate(texts + texts[:10] + texts[-1:]))
    postings = defaultdict(set)
    for n, text in records:
        for token in re.findall(r"\w+", text) + re.findall(r"\S+@\S+", text):
            postings[token].add(n)

    def is_disclosive(term, entity, policy):
        shared_ids = postings[term] & postings[entity]
        information = math.log(len(records) / len(postings[entity]))
        has_min_contexts = (
            len({records[n][1] for n in shared_ids}) >= policy.min_contexts
        )
        return (
            has_min_contexts
            and 1 + math.log(len(shared_ids) / len(postings[term])) / information
            >= policy.max_disclosure
        )

    entities = {token for token in postings if "@" in token}
    terms = set(postings) - entities
    for policy in [
        RedactionPolicy(),
        RedactionPolicy(min_contexts=1),
        RedactionPolicy(max_disclosure=0.7, min_contexts=3),
    ]:
        expected = {
            term
            for term in terms
            if any(is_disclosive(term, entity, policy) for entity in entities)
        }
        assert set() < expected < terms
        assert {
            row.term
            for row in find_disclosive_terms(
                documents(spark, records), policy
            ).collect()
        } == expected


def test_edge_cases_are_unchanged_and_long_runs_are_fully_scanned(spark):
    unchanged_rows = edge_case_rows() + [
        (20, "a" * 300_000 + "@"),
        (21, "1 " * 150_000),
        (22, "7" * 300_000),
    ]
    redaction_cases = {
        23: ("x@" + "b." * 100_000 + "c end", "[EMAIL] end"),
        24: ("é a@b.cc " * 2000, "é [EMAIL] " * 2000),
        25: ("to 10.0.0.1@10.0.0.2, +1 555 010 9999!", "to [EMAIL], [PHONE]!"),
    }
    docs = with_clashing_columns(
        documents(
            spark,
            unchanged_rows + [(n, text) for n, (text, _) in redaction_cases.items()],
        )
    )
    sanitised_df = sanitise(docs)
    assert sorted(sanitised_df.columns) == sorted(docs.columns)
    expected = [row[:2] for row in unchanged_rows] + [
        (n, text) for n, (_, text) in redaction_cases.items()
    ]
    assert_same_rows(rows(sanitised_df, "doc_id", "text"), expected)


def test_redacts_every_name_and_email_in_long_contact_lists(spark):
    people = range(20_000)
    prepositions = enumerate(["at", "of"])
    records = [
        (n, "".join(f"😀 name{k} {word} u{k}@example.org\n" for k in people))
        for n, word in prepositions
    ]
    records += [(10 + n, f"at of {prose(n, 5)}") for n in range(20)]
    sanitised = dict(rows(sanitise(documents(spark, records)), "doc_id", "text"))
    assert set(sanitised[0].splitlines()) == {"😀 [REMOVED] at [EMAIL]"} and sanitised[
        0
    ].count("\n") == len(people)
    assert all(sanitised[n] == text for n, text in records[2:])


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).collect() == []
