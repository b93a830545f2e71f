"""Tests for byte-level BPE built from merge ranks, using tiktoken as the reference."""

import base64
import hashlib
import os
import pickle
import struct
import subprocess
import sys
from unittest import mock

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given as for_any
from hypothesis import settings, strategies

from embank.llm import queries
from embank.llm.byte_bpe import ByteBpe, decode, encode
from tests.compare import assert_rows, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_other_columns_preserved,
    documents,
    with_clashing_columns,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
RANK_FILES = ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]


def build_reference_encoder(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    return tiktoken.Encoding(
        name, pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def bpe():
    return ByteBpe.load()


@pytest.fixture(scope="module")
def plain():
    return build_reference_encoder(RANK_FILES[0])


def encode_texts(bpe, texts):
    return [
        ids
        for batch in bpe.encode(pa.array(texts, pa.string()))
        for ids in batch.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@for_any(
    strategies.lists(
        strategies.text(" \n\t\r\x1c\x85\xa0\u2003\u3000'sdrelT.,1é東🙂")
        | strategies.text()
    )
)
def test_encode_matches_tiktoken_on_arbitrary_text(bpe, plain, texts):
    assert encode_texts(bpe, texts) == list(map(plain, texts))


@pytest.mark.parametrize("name", RANK_FILES)
def test_encode_matches_tiktoken_across_unicode_scripts(name):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 97),
    ]
    texts = [
        "".join(
            f"a{chr(code_point)}'s 1{chr(code_point)}'d"
            for code_point in code_points[i::50]
        )
        for i in range(50)
    ]
    assert encode_texts(ByteBpe.load(name), texts) == list(
        map(build_reference_encoder(name), texts)
    )


def test_offsets_match_tokenizer(spark, bpe):
    texts = ["naïve 東京 🙂!", "", "  two  spaces\n", "🙂"]
    result = encode(
        documents(spark, list(enumerate(texts))).coalesce(1), bpe, with_offsets=True
    )
    for text, offsets in result.select("text", "offsets").collect():
        assert list(map(tuple, offsets)) == bpe.tokenizer.encode(text).offsets


@pytest.mark.parametrize("size", [1, 2, 3, 5])
def test_windows_splitting_multibyte_characters_round_trip(spark, bpe, plain, size):
    text = "a🙂é東京𐍈 naïve 🙂"
    ids = plain(text)
    windows = [(start, ids[start : start + size]) for start in range(0, len(ids), size)]
    rows = sorted(
        decode(documents(spark, windows, "at int, ids array<int>"), bpe).collect()
    )
    assert (
        b"".join(row.head + row.decoded.encode() + row.tail for row in rows)
        == text.encode()
    )
    assert not any("\ufffd" in row.decoded for row in rows)
    assert any(row.tail for row in rows)


def test_decode_handles_invalid_ids_and_partial_characters(spark, bpe, plain):
    partial_char_ids = plain("🙂")[:1]
    rows = [
        (None, b"", ""),
        ([None, -1, 10**6], b"", ""),
        ([64, *partial_char_ids, 65], b"a\xf0\x9fb", "a\ufffdb"),
    ]
    result = decode(documents(spark, [row[:1] for row in rows], "ids array<int>"), bpe)
    assert collect_rows(result.select("ids", "decoded_bytes", "decoded")) == rows


def test_edge_case_rows_and_clashing_columns(spark, bpe, plain):
    rows = [*EDGE_CASE_ROWS, (1, "a<|endoftext|>b"), (2, "x" * 20_000)]
    result = decode(encode(with_clashing_columns(documents(spark, rows)), bpe), bpe)
    expected = [
        (doc_id, plain(text or ""), text or "", b"", b"") for doc_id, text in rows
    ]
    assert (
        collect_rows(result.select("doc_id", "ids", "decoded", "head", "tail"))
        == expected
    )
    assert_other_columns_preserved(result, "ids", "decoded")


def test_empty_input(spark, bpe):
    assert decode(encode(documents(spark, []), bpe), bpe).collect() == []


def test_broadcast_tokenizer_does_not_require_embank_on_executors(spark, bpe, plain):
    with mock.patch.object(
        spark.sparkContext, "broadcast", wraps=spark.sparkContext.broadcast
    ) as broadcast_spy:
        encode(documents(spark, []), bpe)
    worker_script = (
        "import pickle, sys, pyarrow; sys.modules['embank'] = None;"
        "print(next(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['a word'])))[0].as_py())"
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", worker_script],
        input=pickle.dumps(broadcast_spy.call_args.args[0]),
    )
    assert stdout.decode().strip() == str(plain("a word"))


def test_ranks_must_cover_every_byte():
    with pytest.raises(ValueError, match="256 bytes"):
        ByteBpe.from_ranks({b"a": 0})


def test_round_trip_query_on_full_dataset(spark, data_dir, given, plain):
    def compute_count_and_digests(text):
        ids = plain(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = [
        (row["doc_id"], *compute_count_and_digests(row["text"] or ""))
        for row in given("documents")
    ]
    assert_rows(queries.byte_bpe_round_trip(spark, data_dir), expected)
