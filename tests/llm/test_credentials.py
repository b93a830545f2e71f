"""Tests for secret scanning. All keys, passwords and hosts in this module are fake."""

import hashlib
import random
import re

import pytest

from embank.llm import queries
from embank.llm.credentials import find_secrets, redact_secrets
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)

ACCESS_ID = "AKIA" + "EXAMPLE0" * 2
RANDOM = "q7Xv2LmN9pRt4WzB8cYd3HsK6fGj1AeU5oIw0TbV"
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
LINKING_CASES = {
    f"{ACCESS_ID} and {RANDOM}": "[ACCESS] and [SECRET]",
    f"just {RANDOM}": None,
    f"see https://docs.example/x for {RANDOM}": None,
    f"{ACCESS_ID}\n\n{RANDOM}": f"[ACCESS]\n\n{RANDOM}",
    "host=db.example user=alice pwd=hunter": "host=[ENDPOINT] user=[IDENTIFIER] pwd=[SECRET]",
    "host=db.example user=alice": None,
    "[a]\nuser=alice\n[b]\npwd=hunter": None,
    "DB_USER: alice\nDB_PASSWORD: longenough": "DB_USER: [IDENTIFIER]\nDB_[ASSIGN]",
    "🙂 sql://bob:s3cr3t@db.example:5432/x now": "🙂 sql://[IDENTIFIER]:[SECRET]@[ENDPOINT] now",
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _collect_spans(spark, texts, **options):
    spans_by_doc = dict(
        collect_rows(
            find_secrets(documents(spark, enumerate(texts)), **options).select(
                "doc_id", "spans"
            )
        )
    )
    return [
        [tuple(span.values()) for span in spans_by_doc[doc_id]]
        for doc_id in range(len(texts))
    ]


def test_high_confidence_spans_match_reference_patterns(spark):
    rng = random.Random(0)
    fragments = [
        *" :=\"'\n🙂x",
        "Token",
        "token=",
        "API_key",
        "ſecret=",
        "AKIA",
        "ABCD1234",
        "0123456789abcdef",
        "user=",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(3_000)
    ]
    actual = [
        [span for span in spans if span[0] in REFERENCE_PATTERNS]
        for spans in _collect_spans(spark, texts)
    ]
    assert actual == list(map(brute_force, texts))
    assert {span[0] for spans in actual for span in spans} == set(REFERENCE_PATTERNS)


def test_low_confidence_spans_require_counterpart_in_same_scope(spark):
    redacted = redact_secrets(documents(spark, enumerate(LINKING_CASES)))
    assert_rows(
        redacted.select("text", "redacted"),
        [(text, expected or text) for text, expected in LINKING_CASES.items()],
    )


def test_spans_are_linked_across_entire_scope(spark):
    # The key ID, session token and secret key are fake.
    profile_template = "[default]\naws_access_key_id={}\naws_session_{}\naws_secret_access_key={}\n[other]\npwd=hunter"
    profile = profile_template.format(
        "ASIA" + "EXAMPLE0" * 2, "token=" + "Zz" * 200, RANDOM
    )
    comment_lines = "# a remark\n" * 5_000
    expected = {
        profile: profile_template.format("[IDENTIFIER]", "[ASSIGN]", "[SECRET]"),
        "password=Tr0ub4dor&3xyz!! user=alice": "[ASSIGN][SECRET] user=[IDENTIFIER]",
        f"user=alice\n{comment_lines}pwd=hunter": f"user=[IDENTIFIER]\n{comment_lines}pwd=[SECRET]",
    }
    redacted = redact_secrets(documents(spark, enumerate(expected)))
    assert_rows(redacted.select("text", "redacted"), list(expected.items()))


@pytest.mark.parametrize("max_gap", [None, 1, 12, 40])
def test_linking_matches_pairwise_comparison(spark, max_gap):
    rng = random.Random(max_gap)
    texts = []
    expected = []
    for _ in range(300):
        text, spans = "", []
        for key in rng.choices(["user", "pwd", "host"], k=8):
            text += (
                rng.choice(["", "", "\n", "\n\n", "\n[next]"])
                + f"{' ' * rng.randint(1, 25)}{key}="
            )
            value = "x" * rng.choice([4, 7, 60])
            kind = {"user": "identifier", "pwd": "secret", "host": "endpoint"}[key]
            spans.append((kind, len(text), len(text + value)))
            text += value

        def are_linked(a, b):
            gap_text = text[min(a[2], b[2]) : max(a[1], b[1])]
            is_near = len(gap_text) <= (max_gap or len(text)) and not re.search(
                r"\n[\n\[]", gap_text
            )
            return (a[0] == "secret") != (b[0] == "secret") and is_near

        texts.append(text)
        expected.append(
            [span for span in spans if any(are_linked(span, other) for other in spans)]
        )
    assert _collect_spans(spark, texts, max_gap=max_gap) == expected


def test_edge_case_rows_and_clashing_columns(spark):
    repeated_credentials = "user=alice pwd=hunter\n" * 10_000
    cases = [*[(None, ACCESS_ID, "[ACCESS]")] * 2, (None, RANDOM, RANDOM)]
    cases.append((1, repeated_credentials, "user=[IDENTIFIER] pwd=[SECRET]\n" * 10_000))
    result = redact_secrets(
        with_clashing_columns(
            documents(spark, [*EDGE_CASE_ROWS, *(row[:2] for row in cases)])
        )
    )
    assert_rows(
        result.select("doc_id", "text", "redacted"),
        [*((*row, row[1]) for row in EDGE_CASE_ROWS), *cases],
    )
    assert_other_columns_preserved(result, "spans")


def test_empty_input(spark):
    assert redact_secrets(documents(spark, [])).collect() == []


def test_secret_spans_query_on_full_dataset(spark, data_dir, given):
    def build_expected_row(doc_id, text):
        spans = brute_force(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        return (
            doc_id,
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )

    expected = [
        build_expected_row(row["doc_id"], row["text"]) for row in given("documents")
    ]
    assert_rows(queries.secret_spans(spark, data_dir), expected)
