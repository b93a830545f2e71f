"""Test redaction of PII and the terms that disclose it. All names, addresses and numbers are synthetic."""

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest

from embank.llm import queries
from embank.llm.identifiers import find_identifiers
from embank.llm.sanitising import SanitisationPolicy, sanitise
from embank.sources import scratch
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)


def _is_valid_card_number(value):
    digits = re.findall("[0-9]", value)[::-1]
    luhn_sum = sum(
        sum(divmod(int(digit) * (1 + i % 2), 10)) for i, digit in enumerate(digits)
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", _is_valid_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(re.findall("[0-9]", value)) <= 15,
    ),
}


def brute_force(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def brute_force_terms(texts, policy=SanitisationPolicy()):
    """Return the spans of disclosing terms in each text by scoring all of its (term, entity) pairs."""
    parsed_docs = []
    doc_ids_by_term = defaultdict(set)
    doc_ids_by_entity = defaultdict(set)
    for doc_id, text in enumerate(text or "" for text in texts):
        entities, masked_text = set(), text
        for kind, start, end in brute_force(text):
            value = text[start:end].lower()
            entities.add(
                (
                    kind,
                    re.sub("[^0-9]", "", value) if kind in ("card", "phone") else value,
                )
            )
            masked_text = masked_text[:start] + " " * (end - start) + masked_text[end:]
        for entity in entities:
            doc_ids_by_entity[entity].add(doc_id)
        for term in re.findall(r"\w+", f"{text} {masked_text}"):
            doc_ids_by_term[term.lower()].add(doc_id)
        parsed_docs.append((entities, re.finditer(r"\w+", masked_text)))

    def discloses_entity(term, entity):
        n_cooccurrences = len(doc_ids_by_term[term] & doc_ids_by_entity[entity])
        information_content = math.log(len(texts) / len(doc_ids_by_entity[entity]))
        pmi = information_content + math.log(
            n_cooccurrences / len(doc_ids_by_term[term])
        )
        return (
            n_cooccurrences >= policy.min_documents
            and pmi > policy.max_disclosure * information_content
        )

    return [
        [
            ("term", *term.span())
            for term in terms
            if any(discloses_entity(term[0].lower(), entity) for entity in entities)
        ]
        for entities, terms in parsed_docs
    ]


def _sanitise_texts(spark, texts):
    sanitised_by_id = dict(
        collect_rows(
            sanitise(documents(spark, enumerate(texts))).select("doc_id", "sanitised")
        )
    )
    return [sanitised_by_id[doc_id] for doc_id in range(len(texts))]


def test_identifiers_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *"a_@@..+- ()019🙂٣\n",
        "25",
        "256",
        "1.2",
        "b.cc",
        "4111 1111",
        "4111111111111111",
        "+1 555",
        "0199",
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randint(1, 30))))
        for doc_id in range(4_000)
    ]
    spans_by_id = dict(
        collect_rows(sanitise(documents(spark, rows)).select("doc_id", "spans"))
    )
    assert {span["kind"] for spans in spans_by_id.values() for span in spans} == {
        *REFERENCE_PATTERNS,
        "term",
    }
    term_spans = brute_force_terms([text for _, text in rows])
    for doc_id, text in rows:
        assert [tuple(span.values()) for span in spans_by_id[doc_id]] == brute_force(
            text
        ) + term_spans[doc_id]


@pytest.mark.parametrize("run", ["a", "1", "1.", "a@", "+1", "0"])
def test_scans_repetitive_input_in_linear_time(run):
    text = run * 200_000 + ".1.1.1 x@example.org"
    assert ("email", len(text) - 13, len(text)) in find_identifiers(text)


def test_disclosing_terms_are_generalised_or_redacted(spark):
    pii_texts = [
        f"{prefix} Zyxwell, the oboist of Marlowe, at zw@example.org"
        for prefix in ("Ask", "Meet", "ask")
    ]
    distant_term_text = f"ZYXWELL {'of the ' * 20}ZW@example.org zyxwell"
    background_texts = ["Ask or meet the musician of the market at noon"] * 200
    texts = [*pii_texts, distant_term_text, "Quux met 10.0.0.1", *background_texts]
    policy = SanitisationPolicy(taxonomy={"oboist": "musician"})
    result = dict(
        collect_rows(
            sanitise(documents(spark, enumerate(texts)), policy).select(
                "doc_id", "sanitised"
            )
        )
    )
    assert result[0] == "Ask [REMOVED], the musician of mar*, at [EMAIL]"
    assert result[3] == f"[REMOVED] {'of the ' * 20}[EMAIL] [REMOVED]"
    assert result[4] == "[REMOVED] [REMOVED] [IP]"
    assert [result[doc_id] for doc_id in range(5, 205)] == background_texts


def test_redacts_term_regardless_of_distance_from_identifier(spark):
    filler = "of the " * 200
    distant_texts = [f"Zyxwell {filler}zw@example.org"] * 2
    mixed_texts = [*["Quux qx@example.org"] * 3, *[f"Quux {filler}qx@example.org"] * 7]
    background_texts = ["news of the day"] * 200
    far = f"[REMOVED] {filler}[EMAIL]"
    near = "[REMOVED] [EMAIL]"
    assert (
        _sanitise_texts(spark, [*distant_texts, *mixed_texts, *background_texts])
        == [far] * 2 + [near] * 3 + [far] * 7 + background_texts
    )


def test_redacts_name_concatenated_with_identifier(spark):
    background_texts = ["ask at noon"] * 20
    assert _sanitise_texts(
        spark, ["ask Quux10.0.0.1", "at10.0.0.2", *background_texts]
    ) == ["ask [REMOVED][IP]", "at[IP]", *background_texts]


def test_redacts_every_name_in_long_email_list(spark):
    email_list = "".join(f"Quux{i} at q{i}@example.org\n" for i in range(20_000))
    background_texts = ["ask at noon"] * 20
    assert _sanitise_texts(spark, [email_list, *background_texts]) == [
        "[REMOVED] at [EMAIL]\n" * 20_000,
        *background_texts,
    ]


def test_staged_row_count_is_linear_for_list_of_recurring_emails(spark, monkeypatch):
    staged_row_counts = []
    original_write = scratch._write_scratch

    def write_and_count_rows(*args):
        path = original_write(*args)
        staged_row_counts.append(spark.read.parquet(path).count())
        return path

    lines = [f"Quux{i} at q{i}@example.org\n" for i in range(20_000)]
    mentions = [f"Quux{i} at noon" for i in range(20_000)]
    monkeypatch.setattr(scratch, "_write_scratch", write_and_count_rows)
    masked = ["quu* at [EMAIL]\n"] * len(lines)
    assert _sanitise_texts(spark, ["".join(lines), *lines, *mentions]) == [
        "".join(masked),
        *masked,
        *mentions,
    ]
    assert sum(staged_row_counts) < 30 * len(lines)


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    pii_rows = [
        (None, "+1.2.3.4 555 0199 1", "[PHONE]"),
        *[(905, "a@example.org", "[EMAIL]")] * 2,
    ]
    result_df = sanitise(
        with_clashing_columns(
            documents(spark, [*EDGE_CASE_ROWS, *(row[:2] for row in pii_rows)])
        )
    )
    assert_rows(
        result_df.select("doc_id", "text", "sanitised"),
        [*((*row, row[1]) for row in EDGE_CASE_ROWS), *pii_rows],
    )
    assert_other_columns_preserved(result_df, "spans", "sanitised")


def test_empty_table(spark):
    assert sanitise(documents(spark, [])).collect() == []


def test_personal_data_spans_on_full_table(spark, data_dir, given):
    expected = {row["doc_id"]: brute_force(row["text"]) for row in given("documents")}
    term_spans = dict(
        zip(
            expected,
            brute_force_terms([row["text"] for row in given("documents")]),
            strict=True,
        )
    )
    rows = collect_rows(queries.personal_data_spans(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(expected)
    for doc_id, *counts, digest, spans in rows:
        serialised_spans = ",".join(
            ":".join(map(str, span)) for span in expected[doc_id]
        )
        assert counts == [
            sum(span[0] == kind for span in expected[doc_id])
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(serialised_spans.encode()).hexdigest()
        assert re.fullmatch(f"{serialised_spans}(,term:[0-9]+:[0-9]+)*", spans)
        assert spans == ",".join(
            ":".join(map(str, span)) for span in expected[doc_id] + term_spans[doc_id]
        )
