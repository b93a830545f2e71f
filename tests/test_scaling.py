"""Tests for shuffle volume, output size and memory use. All documents, including malformed ones, are synthetic."""

import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, spark_partition_id

from embank.llm import jaccard_join
from embank.llm.tokenizing import split_batch
from embank.llm.word_table import _iter_ranked_words
from embank.operators import quality
from embank.operators.records import assign_and_partition_tenants
from embank.operators.sieve import BlockedBloomFilter
from embank.plans.load import load_source, load_tenants
from embank.plans.run import Run
from embank.queries import streams
from embank.sources import exports
from embank.sources.listing import Table
from embank.sources.scratch import stage
from embank.sources.warehouse import Warehouse
from embank.sources.writers import replacing
from tests import demo
from tests.awkward import make_document
from tests.compare import assert_rows, collect_rows
from tests.frames import frame
from tests.llm.corpus import documents, generate_text

MANY_DEFECTS = [
    make_document(
        f"d{number}", "Desordre", designation=f"D{number}", geometry="POINT (1 1)"
    )
    for number in range(1000)
]


def _capture_written_rows(job):
    with mock.patch("embank.sources.update.replacing", wraps=replacing) as write_spy:
        job()
    (call,) = write_spy.call_args_list
    return call.args[0]


def _load_warehouse(spark, schemas, warehouse_dir):
    warehouse = Warehouse(spark, str(warehouse_dir), None)
    load_tenants(
        warehouse,
        demo.documents(spark, MANY_DEFECTS),
        demo.registry(spark),
        schemas,
        Run(),
    )
    return warehouse


def test_load_shuffles_documents_once(spark, schemas, tmp_path):
    plan = (
        _capture_written_rows(lambda: _load_warehouse(spark, schemas, tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange ") - plan.count("BroadcastExchange ") == 1


@pytest.fixture
def shuffling(spark):
    """Return a session with automatic broadcast joins and adaptive query execution disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def _count_shuffled_rows(df):
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.mark.parametrize("words", [1, 1024])
def test_bloom_filter_matches_semi_and_anti_joins_even_when_saturated(
    shuffling, monkeypatch, words
):
    monkeypatch.setattr("embank.operators.sieve.MAX_WORDS", words)
    key_rows = [
        (name, number) for name in ("a", "b", None) for number in (*range(100), None)
    ]
    join_keys = ["word", "bits"]
    probe_df, build_df = (
        frame(shuffling, "word string, bits int", rows * 2)
        for rows in (key_rows, key_rows[::2])
    )
    bloom_filter = BlockedBloomFilter(build_df, join_keys)
    assert_rows(
        bloom_filter.matching(probe_df),
        collect_rows(probe_df.join(build_df, join_keys, "left_semi")),
    )
    assert_rows(
        bloom_filter.others(probe_df),
        collect_rows(probe_df.join(build_df, join_keys, "left_anti")),
    )


def test_only_candidate_texts_are_shuffled(shuffling):
    docs_df = documents(
        shuffling, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(500)]
    )
    fingerprinted_df = docs_df.filter("doc_id < 5").withColumn(
        "fingerprint", jaccard_join._fingerprint()
    )
    nodes_df = stage(
        fingerprinted_df.selectExpr(
            "doc_id AS first_doc_id", "octet_length(text) AS bytes", "fingerprint"
        )
    )
    with_text_df = jaccard_join._with_text(nodes_df, docs_df)
    assert _count_shuffled_rows(with_text_df) < 20 and with_text_df.count() == 5


def test_deduplication_shuffles_only_candidates(shuffling):
    docs_df = documents(
        shuffling, [(doc_id, generate_text(doc_id % 495, 30)) for doc_id in range(500)]
    )
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert _count_shuffled_rows(deduplicated_df) < 20 and deduplicated_df.count() == 495


def test_chunked_ranking_uses_much_less_memory_than_full_batch_tokenization():
    texts = pa.array(["one two three four " * 100] * 4000)
    common_words = pa.chunked_array([[" two", " one"]])

    def measure_peak_memory(fn):
        tracemalloc.start()
        try:
            return fn(), tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    _, full_batch_peak = measure_peak_memory(lambda: split_batch(texts))
    match_count, chunked_peak = measure_peak_memory(
        lambda: sum(
            (ranks == 1).sum()
            for _, ranks, _ in _iter_ranked_words(texts, common_words)
        )
    )
    assert match_count == 400_000 and chunked_peak < full_batch_peak / 4


def test_multi_table_write_projects_each_table_to_its_own_columns(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), None)
    tables = [
        Table("demo", name, {name: "string"}, "test", "2025-01-01") for name in "ab"
    ]
    rows = [("demo", name, {"a": "1", "b": "2"}) for name in "ab"]
    with warehouse.updating(["demo"]) as update:
        cells_df = frame(
            spark, "tenant string, cls string, cells map<string,string>", rows
        )
        update.replace(warehouse.tables, cells_df, tables)
    assert sorted(warehouse.tables.rows().collect()) == [
        ("demo", "a", {"a": "1"}),
        ("demo", "b", {"b": "2"}),
    ]


def test_selecting_ids_prunes_other_columns_from_scan(spark, schemas, tmp_path):
    ids_df = _load_warehouse(spark, schemas, tmp_path).records().select("_id")
    assert (
        "ReadSchema: struct<_id:string>"
        in ids_df._jdf.queryExecution().executedPlan().toString()
    )
    assert ids_df.distinct().count() == len(MANY_DEFECTS)


def test_compressed_exports_are_small_and_round_trip(spark, tmp_path):
    export_df = demo.documents(
        spark,
        [*MANY_DEFECTS, *demo.SKIPPED_DOCUMENTS, ("none", None), ("broken", "é\r\n{")],
    )
    exports.write_exports(export_df, str(tmp_path), keyed=True, compressed=True)
    assert_rows(
        exports.read_documents(spark, str(tmp_path), demo.registry(spark), keyed=True),
        collect_rows(export_df),
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*/part-*"))
        < sum(len(doc) for _, doc in MANY_DEFECTS) / 2
    )


def test_stored_tables_use_zstd_compression(spark, schemas, tmp_path):
    _load_warehouse(spark, schemas, tmp_path)
    assert {file.suffixes[-2] for file in tmp_path.glob("tables/**/part-*")} == {
        ".zstd"
    }


def _max_records_per_partition(job):
    with mock.patch("embank.operators.records.DOCUMENTS_PER_TASK", 50):
        records_df = _capture_written_rows(job).filter("table = 'desordre'")
    return max(
        row["count"]
        for row in records_df.selectExpr("spark_partition_id() AS at")
        .groupBy("at")
        .count()
        .collect()
    )


def test_load_keeps_partitions_small(spark, schemas, tmp_path):
    assert (
        _max_records_per_partition(lambda: _load_warehouse(spark, schemas, tmp_path))
        < 80
    )


def test_single_source_load_keeps_partitions_small(spark, schemas, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), None)
    export_df = demo.documents(spark, MANY_DEFECTS)
    assert (
        _max_records_per_partition(
            lambda: load_source(warehouse, export_df, "db_demo", "demo", schemas, Run())
        )
        < 80
    )


def test_load_limits_partition_bytes_for_large_documents(spark):
    def make_export(source, n_documents, doc_length):
        return spark.range(n_documents).selectExpr(
            f"'{source}'", "string(id)", f"repeat('x', {doc_length})"
        )

    export_df = (
        make_export("db_small", 100_000, 10)
        .union(make_export("db_large", 2000, 100_000))
        .union(make_export("db", 5, "NULL"))
    )
    sources = {"large": "db_large", "null": "db", "small": "db_small"}
    partitioned_df = assign_and_partition_tenants(
        export_df.toDF("source_db", "doc_id", "doc"), sources
    )
    partition_stats = (
        partitioned_df.groupBy(spark_partition_id())
        .agg(count("*"), F.sum(octet_length("doc")))
        .collect()
    )
    _, counts, sizes = zip(*partition_stats)
    assert sum(counts) == 102_005 and max(sizes) < 40_000_000


def test_duplicate_documents_are_counted_without_partition_skew(
    spark, schemas, tmp_path
):
    duplicates_df = (
        spark.range(20_000)
        .crossJoin(demo.documents(spark, [MANY_DEFECTS[0], ("none", None)]))
        .drop("id")
    )
    export_df = demo.documents(
        spark,
        [
            *MANY_DEFECTS,
            MANY_DEFECTS[1],
            make_document("D0", "Desordre", designation="wins"),
        ],
    ).union(duplicates_df)
    warehouse = Warehouse(spark, str(tmp_path), None)
    run = Run()
    with mock.patch.object(
        quality, "records_and_outcomes", wraps=quality.records_and_outcomes
    ) as parse_spy:
        load_source(warehouse, export_df, "db_demo", "demo", schemas, run)
    partition_counts = (
        parse_spy.call_args.args[0].groupBy(spark_partition_id()).count().collect()
    )
    assert max(row["count"] for row in partition_counts) < 200
    manifest_df = warehouse.manifest.read(run.id).select(
        "status", "n_docs", "n_repeats"
    )
    assert_rows(
        manifest_df,
        [("loaded", len(MANY_DEFECTS) + 1, 20_001), ("malformed", 1, 19_999)],
    )
    stored_df = warehouse.table("demo", "desordre")
    assert (
        stored_df.count() == len(MANY_DEFECTS)
        and stored_df.filter("_id = 'd0'").first().designation == "wins"
    )


def test_stream_replay_writes_gzipped_exports(spark, tables_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "scratch_folder", lambda _, purpose: str(tmp_path))
    monkeypatch.setattr(
        streams, "replay", lambda archive, deliver, start: deliver(archive)
    )
    streams.stream_load_exports(spark, tables_dir("awkward"))
    assert {file.suffix for file in tmp_path.glob("*/part-*")} == {".gz"}
