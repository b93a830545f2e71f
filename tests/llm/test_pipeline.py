"""Test the corpus pipeline stages individually and end to end. All names and addresses are synthetic."""

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from embank.sources.scratch import stage
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    generate_text,
    with_clashing_columns,
)

STAGES_BY_NAME = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def docs(spark):
    texts = {doc_id: (generate_text(doc_id, 100), "aa") for doc_id in range(30)}
    texts |= {
        doc_id: (generate_text(doc_id, 100, ("sch", "ür", "ein", "zu")), "bb")
        for doc_id in range(30, 60)
    }
    texts |= {
        60: (texts[0][0], None),
        61: (f"{texts[1][0]} more", "aa"),
        62: (f"{generate_text(62, 90)} a@example.org", "aa"),
    }
    rows = [
        (doc_id, text, lang, f"s{doc_id % 3}", len(text))
        for doc_id, (text, lang) in texts.items()
    ]
    return with_clashing_columns(
        documents(
            spark,
            [*rows, *((*row, None, None, None) for row in EDGE_CASE_ROWS)],
            DOCUMENT_SCHEMA,
        )
    )


def test_each_stage_processes_previous_stage_output(spark, docs, tokenizer):
    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, ""))
        outputs[name] = docs.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()
    }
    assert set(range(63)) <= set(id_counts["language_id"]) and not {
        901,
        902,
        903,
    } & set(id_counts["language_id"])
    assert set(id_counts["language_id"]) - set(id_counts["near_duplicates"]) == {60, 61}
    changed_rows = set(outputs["personal_data"]) - set(outputs["near_duplicates"])
    assert [
        (row.doc_id, row.text[-8:], row.n_chars - len(row.text)) for row in changed_rows
    ] == [(62, " [EMAIL]", 0)]
    assert id_counts["source_mix"][0] == 2 and set(outputs["source_mix"]) <= set(
        outputs["personal_data"]
    )
    encoded = Counter((row.doc_id, *row.ids) for row in outputs["bpe"])
    assert encoded == Counter(
        (row.doc_id, *tokenizer.encode(row.text).ids) for row in outputs["source_mix"]
    )


def test_redacts_unique_name_next_to_unique_email_after_deduplication(spark):
    background_texts = [f"Write to {generate_text(i, 20)} at noon" for i in range(20)]
    texts = [*["Write to Zyxwell at zw@example.org"] * 2, *background_texts]
    docs_df = documents(
        spark,
        [(doc_id, text, "aa", "s0", len(text)) for doc_id, text in enumerate(texts)],
        DOCUMENT_SCHEMA,
    )
    sanitised_df = STAGES_BY_NAME["personal_data"](
        spark, stage(STAGES_BY_NAME["near_duplicates"](spark, docs_df, "")), ""
    )
    assert [row.text for row in sorted(sanitised_df.collect())] == [
        "Write to [REMOVED] at [EMAIL]",
        *background_texts,
    ]


@pytest.mark.parametrize("name", STAGES_BY_NAME)
def test_stage_handles_edge_case_rows_and_empty_input(spark, docs, name):
    result_df = STAGES_BY_NAME[name](spark, docs, "")
    if name == "bpe":
        assert len(result_df.collect()) == docs.count()
    else:
        assert result_df.dtypes == docs.dtypes
        assert_other_columns_preserved(result_df)
    assert (
        STAGES_BY_NAME[name](spark, documents(spark, [], DOCUMENT_SCHEMA), "").collect()
        == []
    )


def test_unlabelled_corpus_keeps_all_texts_containing_letters(spark):
    unlabelled_df = documents(
        spark, [(*row, None, None, None) for row in EDGE_CASE_ROWS], DOCUMENT_SCHEMA
    )
    output_rows = STAGES_BY_NAME["language_id"](spark, unlabelled_df, "").collect()
    assert Counter(row[:2] for row in output_rows) == Counter(
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    )


def test_pipeline_on_full_table(spark, data_dir, given):
    texts = {row["doc_id"]: row["text"] for row in given("documents")}
    rows = corpus_pipeline.run(spark, data_dir).drop("ids").collect()
    digests_by_id = {row.doc_id: row.decoded_sha256 for row in rows}
    assert len(texts) < len(rows) <= 2 * len(digests_by_id)
    assert len({texts[doc_id] for doc_id in digests_by_id}) == len(digests_by_id)
    for doc_id, digest in digests_by_id.items():
        is_unchanged = digest == hashlib.sha256(texts[doc_id].encode()).hexdigest()
        assert (
            not is_unchanged
            if "@" in texts[doc_id]
            else is_unchanged or any(map(str.isdigit, texts[doc_id]))
        )
