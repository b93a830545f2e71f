"""Tests for table replacement: SQL read consistency when a job fails at any step, and write cost."""

import threading
from functools import partial
from unittest import mock

import pytest
from embank.plans.load import load_source, load_tenants
from embank.plans.run import Run
from embank.session import simple_explain_mode, run_concurrently
from embank.sources.listing import Table
from embank.sources.sql_names import SqlCatalog, list_catalog_entries
from embank.sources.warehouse import Warehouse
from tests import demo
from tests.frames import frame

ROW_COUNTS_QUERY = "SELECT (SELECT count(*) FROM safe_demo.desordre), (SELECT count(*) FROM safe_demo.digue)"


@pytest.fixture
def warehouse(spark, schemas, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), "safe_")
    load_tenants(warehouse, demo.documents(spark), demo.registry(spark), schemas, Run())
    return warehouse


def _crash_after_first_call(job, target, method_name):
    """Run ``job`` and inject a failure right after its first call to the given method."""
    original = getattr(target, method_name)

    def call_then_fail(*args):
        original(*args)
        raise OSError("the job was lost")

    with mock.patch.object(target, method_name, call_then_fail), pytest.raises(
        OSError, match="was lost"
    ):
        job()


def test_falls_back_to_previous_listing_when_latest_is_missing(
    spark, schemas, warehouse, tmp_path
):
    load_source(
        warehouse,
        demo.documents(spark, demo.DEFECTS[:2]),
        "db_demo",
        "demo",
        schemas,
        Run(),
    )
    (latest_listing,) = tmp_path.glob("catalog/copy=0/owner=demo/part-*")
    latest_listing.unlink()
    assert warehouse.table("demo", "desordre").count() == 6


def test_catalog_round_trips_names_and_origins_containing_metadata_syntax(
    spark, tmp_path
):
    texts = [
        "plain",
        "Été",
        "x]\nSchema: root\n |-- y: string",
        "a, object_type=layer, origin=b]\n",
        "x]\n",
        "",
    ]
    columns = {"a b": "string", "é": "bigint"}
    name_origin_pairs = [
        *((text, "db") for text in texts),
        *((f"t{i}", text) for i, text in enumerate(texts)),
    ]
    tables = [
        Table("demo", name, columns, origin, "2026-01-01", "tables")
        for name, origin in name_origin_pairs
    ]
    SqlCatalog(spark, str(tmp_path), "texts_").point_to(["demo"], tables)
    spark.sql("CREATE VIEW texts_demo.mine AS SELECT 1 AS one")
    entries = list(list_catalog_entries(spark, "texts_demo"))
    assert sorted((entry.object_name, entry.origin) for entry in entries) == sorted(
        name_origin_pairs
    )
    assert all(
        (entry.object_type, entry.columns) == ("table", ["a%20b", "é"])
        for entry in entries
    )


def test_simple_explain_mode_preserves_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.ui.explainMode"
    session.conf.unset(config_key)
    with simple_explain_mode(session):
        assert session.conf.get(config_key).lower() == "simple"
    assert session.conf.get(config_key, None) is None
    session.conf.set(config_key, "extended")
    with simple_explain_mode(session):
        assert session.conf.get(config_key).lower() == "extended"


def test_concurrent_steps_have_isolated_local_properties(spark):
    barrier = threading.Barrier(3)

    def run_step(name):
        spark.sparkContext.setLocalProperty("step", name)
        barrier.wait()
        return spark.sparkContext.getLocalProperty("step")

    assert run_concurrently(
        spark, *(partial(run_step, name) for name in "abc")
    ) == list("abc")
