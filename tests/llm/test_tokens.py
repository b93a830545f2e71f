"""Test token ids against whole-text tokenizer output, and lossless round trips through rANS files."""

import hashlib
import itertools
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given as given_values
from hypothesis import settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from embank.llm import queries, rans, word_table
from embank.llm.buffers import (
    as_lists,
    lengths_to_offsets,
    encode_varints,
    decode_varints,
)
from embank.llm.token_files import read_token_files, write_token_files
from embank.llm.tokenizing import (
    truncate_cache_entries,
    load_tokenizer,
    split_batch,
    split_words,
    tokenize,
)
from tests.compare import collect_rows
from tests.frames import evaluate_expression
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)

_EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r.,'\"aZés09-!\x00\x1c\x85\xa0à東🙂",
    *map(
        chr,
        (
            0x1680,
            0x180E,
            0x2003,
            0x200B,
            0x2028,
            0x3000,
            0xFEFF,
            0x0301,
            0x1E4D0,
            0x0660,
        ),
    ),
    *("'s", "'ll", " the", "<|endoftext|>", "<|", "word"),
]
_CODE_PAGES = [*range(0, 0xD800, 256), *range(0xE000, 0x20000, 256)]
TOKEN_IDS_SCHEMA = "doc_id bigint, ids array<int>"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    random_rows = [
        (doc_id, "".join(rng.choices(_EDGE_CASE_FRAGMENTS, k=rng.randint(1, 40))))
        for doc_id in range(800)
    ]
    return [*random_rows, (800, "x" * 20_000), (801, " " * 5_000), *EDGE_CASE_ROWS]


def _encode_text(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def _assert_rows_equal(df, expected):
    assert sorted(collect_rows(df), key=repr) == sorted(expected, key=repr)


def test_cache_respects_byte_limit_with_long_words():
    words = pa.array(["東" * 1000 + str(i) for i in range(100)])
    ids = [[7] * 2000] * 100
    cached = truncate_cache_entries(words, pa.array(ids, pa.list_(pa.int32())), 50_000)
    assert (
        len(cached[0]) == 4
        and sum(column.get_total_buffer_size() for column in cached) <= 50_000
    )


@pytest.mark.parametrize("max_cached_bytes", [50, 10**7])
def test_cached_tokenization_matches_tokenizer(
    spark, tokenizer, rows, max_cached_bytes
):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    try:
        encoded_df = tokenize(
            documents(spark, rows).coalesce(2), tokenizer, max_cached_bytes
        )
        _assert_rows_equal(
            encoded_df, [(*row, _encode_text(tokenizer, row[1])) for row in rows]
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("max_bytes", [0, 2_000, 10_000_000])
def test_word_table_encoding_and_decoding_match_tokenizer(
    spark, tokenizer, rows, max_bytes
):
    docs_df = with_clashing_columns(documents(spark, rows))
    decoded_df = word_table.decode(
        word_table.encode(docs_df, tokenizer, max_bytes), tokenizer
    )
    _assert_rows_equal(
        decoded_df.select("doc_id", "ids", "decoded"),
        [(doc_id, _encode_text(tokenizer, text), text or "") for doc_id, text in rows],
    )
    assert_other_columns_preserved(decoded_df, "ids", "decoded")


def test_spark_and_arrow_word_splits_match_across_code_points(spark):
    texts = [
        "".join(
            f"{chr(code_point)} {chr(code_point)}."
            for code_point in range(start, start + 256)
        )
        for start in _CODE_PAGES
    ]
    words, offsets = split_batch(pa.array(texts))
    assert (
        evaluate_expression(spark, split_words, texts)
        == as_lists(words, offsets).to_pylist()
    )


def test_encoding_and_decoding_share_one_python_worker(spark, tokenizer, capsys):
    word_table.decode(
        word_table.encode(documents(spark, [(1, "to be")]), tokenizer), tokenizer
    ).explain()
    assert "join_pieces(assemble(" in capsys.readouterr().out


def test_word_table_has_one_row_per_distinct_word(spark, tokenizer):
    words_df = word_table.build_word_table(
        documents(spark, [(1, "to be, to be"), (2, "to be")]), tokenizer
    )
    _assert_rows_equal(
        words_df.drop("ids"), [("to", 2), (" be", 3), (",", 1), (" to", 1)]
    )


def test_decode_handles_invalid_and_unknown_ids(spark, tokenizer):
    rng = random.Random(1)
    sequences = [rng.choices([*range(94, 256), 50256, 60000], k=12) for _ in range(200)]
    decoded_df = word_table.decode(
        documents(
            spark,
            [*enumerate(sequences), (-1, None), (-2, [None, -5, 0])],
            TOKEN_IDS_SCHEMA,
        ),
        tokenizer,
    )
    expected = [
        (doc_id, tokenizer.decode(ids, skip_special_tokens=False))
        for doc_id, ids in enumerate(sequences)
    ]
    _assert_rows_equal(decoded_df.drop("ids"), [*expected, (-1, ""), (-2, "!")])


def test_rejects_lossy_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        load_tokenizer("word_bpe_49k.json")


@given_values(st.lists(st.lists(st.integers(0, 2**32 - 1), max_size=8), max_size=5))
def test_varints_round_trip(sequences):
    values = np.array(sum(sequences, []), np.uint32)
    offsets = lengths_to_offsets(list(map(len, sequences)))
    decoded_values, decoded_offsets = decode_varints(encode_varints(values, offsets))
    assert (decoded_values.tolist(), decoded_offsets.tolist()) == (
        values.tolist(),
        offsets.tolist(),
    )


@settings(deadline=None)
@given_values(st.lists(st.integers(0, 20), max_size=300), st.integers(1, 40), st.data())
def test_any_block_slice_round_trips(symbols, segment_steps, data):
    symbols = np.array(symbols, np.int64)
    codec = rans.RansCodec(
        rans.normalize_frequencies(np.bincount(symbols, minlength=21))
    )
    start, stop = sorted(data.draw(st.tuples(*[st.integers(0, len(symbols))] * 2)))
    assert (
        codec.decode(codec.encode(symbols, segment_steps), start, stop).tolist()
        == symbols[start:stop].tolist()
    )


def test_block_size_is_near_entropy_and_corruption_is_isolated_to_one_segment():
    symbols = np.random.default_rng(0).zipf(1.3, 1_500_000) % 50_000
    counts = np.bincount(symbols)
    codec = rans.RansCodec(rans.normalize_frequencies(counts))
    frame = bytearray(codec.encode(symbols))
    assert len(frame) < 1.03 * -np.log2(counts[symbols] / len(symbols)).sum() / 8
    assert np.array_equal(codec.decode(frame), symbols)
    frame[len(frame) // 6] ^= 1
    assert np.array_equal(
        codec.decode(frame, 600_000, 1_200_000), symbols[600_000:1_200_000]
    )
    with pytest.raises(ValueError, match="damaged"):
        codec.decode(frame)
    with pytest.raises(ValueError, match="frequency table"):
        rans.RansCodec(rans.normalize_frequencies(counts + 1)).decode(frame)


def test_token_files_store_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(2)
    regular_rows = [
        (doc_id, rng.choices(range(70_000), k=rng.randint(1, 60)))
        for doc_id in range(300)
    ]
    rows = [
        (None, [5]),
        *regular_rows,
        (300, None),
        (301, []),
        (302, [7, 8]),
        (302, [7, 8]),
        (303, [1] * 5_000),
    ]
    docs_df = documents(
        spark, rng.sample(rows, len(rows)), TOKEN_IDS_SCHEMA
    ).withColumn("row", lit("mine"))
    write_token_files(docs_df, str(tmp_path), 70_000, end_id=9, block_tokens=500)
    sequences = [[*(ids or ()), 9] for _, ids in rows]
    expected = list(
        zip(
            (doc_id for doc_id, _ in rows),
            itertools.accumulate(map(len, sequences), initial=0),
            sequences,
        )
    )
    _assert_rows_equal(read_token_files(spark, str(tmp_path)), expected)
    _assert_rows_equal(
        read_token_files(spark, str(tmp_path), between=(17, 140)), expected[18:142]
    )


def test_rejects_out_of_vocabulary_ids(spark, tmp_path):
    with pytest.raises(PythonException, match="between 0 and 9"):
        write_token_files(
            documents(spark, [(1, [10])], TOKEN_IDS_SCHEMA), str(tmp_path), 10
        )


def test_empty_tables(spark, tokenizer, tmp_path):
    empty_df = documents(spark, [])
    write_token_files(
        tokenize(empty_df, tokenizer), str(tmp_path), tokenizer.get_vocab_size()
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []
    assert (
        word_table.decode(word_table.encode(empty_df, tokenizer), tokenizer).collect()
        == []
    )


def test_round_trip_queries_on_full_table(spark, tokenizer, data_dir, given):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    texts = dict(sorted((row["doc_id"], row["text"]) for row in given("documents")))
    ids_by_doc = {
        doc_id: _encode_text(tokenizer, text) for doc_id, text in texts.items()
    }
    digests = [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(texts[doc_id]))
        for doc_id, ids in ids_by_doc.items()
    ]
    _assert_rows_equal(queries.bpe_round_trip(spark, data_dir), digests)
    offsets = itertools.accumulate(
        (len(ids) + 1 for ids in ids_by_doc.values()), initial=0
    )
    checksums = [
        (doc_id, next(offsets), len(ids) + 1, zlib.crc32(np.array([*ids, 0], "<u4")))
        for doc_id, ids in ids_by_doc.items()
    ]
    _assert_rows_equal(queries.token_file_round_trip(spark, data_dir), checksums)
