"""Run the CLI commands on export files and check the resulting warehouse."""

import json
from unittest import mock

import pytest

from embank.cli import main
from embank.operators.catalog import infer_view_relations
from embank.operators.views import format_for_display
from embank.plans.run import Run
from embank.sources.geojson import FeatureExport
from embank.sources.table_store import TableStore
from embank.sources.warehouse import Warehouse
from tests import awkward, demo
from tests.compare import assert_rows, list_data_files


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    deletion = (1, "db_demo", "d6", True, None, None)
    tables = {
        "source_registry": demo.REGISTRY,
        "lookup_mapping": demo.LOOKUP_MAPPING,
        "lookup_codes": demo.LOOKUP_CODES,
    }
    awkward.write_tables(root, tables | {"doc_changes": [deletion]})
    (root / "demo.ecore").write_text(demo.MODEL)
    (root / "source_db=db_demo").mkdir()
    lines = [
        doc for _, doc in demo.HIERARCHY + demo.DEFECTS * 2 + demo.SKIPPED_DOCUMENTS
    ]
    (root / "source_db=db_demo" / "all.jsonl").write_text("\n".join(lines))
    return root


def _run_cli(root, command, warehouse_dir="warehouse"):
    path_options = {
        "source_registry": f"--registry {root}/source_registry.parquet",
        "lookup_mapping": f"--lookup-mapping {root}/lookup_mapping.parquet",
        "lookup_codes": f"--lookup-codes {root}/lookup_codes.parquet",
    }
    command_line = command.format(
        root=root, model=f"--model {root}/*.ecore", **path_options
    )
    main([*command_line.split(), "--warehouse", f"{root}/{warehouse_dir}"])


@pytest.fixture(scope="module")
def warehouse(spark, root):
    _run_cli(
        root,
        "refresh {source_registry} --exports {root} {model} {lookup_mapping} {lookup_codes} --run-id night",
    )
    return Warehouse(spark, f"{root}/warehouse")


def test_class_tables_store_all_declared_columns_as_strings(warehouse, schemas):
    defects_df = warehouse.table("demo", "desordre")
    assert defects_df.dtypes == [(name, "string") for name in schemas["desordre"]]
    assert defects_df.count() == 6
    assert {
        (entry.origin, entry.stamped_on) for entry in warehouse.tables.catalog()
    } == {("db_demo", Run().day)}


def test_publishes_point_and_line_layers(warehouse):
    points_df = warehouse.table("demo", "v_desordre_p")
    assert points_df.columns == [
        "gid",
        "geom",
        "_id",
        "designation",
        "linearid",
        "typedesordre",
    ]
    assert sorted(points_df.collect()) == [
        (1, "SRID=2154;POINT(5 2)", "d1", "se-a d1", "t1", "ERO:Erosion"),
        (2, "SRID=2154;POINT(7 7)", "d6", "se-a d6", "t1", None),
    ]
    assert warehouse.table("demo", "v_desordre_l").collect() == [
        (
            1,
            "SRID=2154;MULTILINESTRING((1 1,4 5))",
            "d2",
            'demo Éboulis "a"\n',
            "t2",
            None,
        )
    ]


def test_child_view_keeps_orphans_and_decodes_each_role(warehouse):
    display_df = format_for_display(warehouse.table("demo", "v_desordreobservations"))
    assert display_df.columns == [
        "gid",
        "_id",
        "_pos",
        "date",
        "id",
        "suivi",
        "urgence",
        "label",
    ]
    assert sorted(display_df.collect()) == [
        (1, "d1", 1, "2024-01-05", "o1", None, "Faible", "2024-01-05 : Faible"),
        (2, "d1", 2, None, "o2", "Faible", "Forte", None),
        (3, "d5", 1, None, "o3", None, None, None),
    ]


def test_stored_relations_match_inferred_relations(warehouse):
    stored_df = warehouse.relations.table("demo", "relations")
    assert stored_df.count() == 4
    inferred_df = infer_view_relations(warehouse.column_listing())
    assert_rows(
        inferred_df.drop("tenant"), stored_df.drop("n_linked", "n_unlinked").collect()
    )


def test_logs_and_quarantine(warehouse):
    totals_df = (
        warehouse.manifest.read("night").groupBy("status").sum("n_docs", "n_repeats")
    )
    assert_rows(
        totals_df,
        [
            ("loaded", 12, 6),
            ("lookup_class", 1, 0),
            ("unknown_class", 1, 0),
            ("malformed", 1, 0),
        ],
    )
    assert_rows(
        warehouse.skipped_documents.read("night").select("doc"),
        [(doc,) for _, doc in demo.SKIPPED_DOCUMENTS],
    )
    assert_rows(
        warehouse.invalid_values.read("night").select("_id", "reason"),
        [("d3", "bad_geometry")],
    )
    assert_rows(
        warehouse.completions.read("night"),
        [("night", "demo", 1), ("night", "other", 1)],
    )


def test_source_without_export_directory_creates_no_tables(warehouse):
    with pytest.raises(KeyError, match="other"):
        warehouse.table("other", "desordre")


def test_missing_export_root_raises_and_preserves_tables(root, warehouse):
    files_before = list_data_files(root / "warehouse/tables")
    with pytest.raises(FileNotFoundError, match="typo"):
        _run_cli(
            root, "load --exports {root}/typo {model} --source db_demo --tenant demo"
        )
    assert list_data_files(root / "warehouse/tables") == files_before != set()


def test_strict_publish_reports_invalid_record_and_preserves_views(root, warehouse):
    files_before = list_data_files(root / "warehouse/layers")
    with pytest.raises(ValueError, match="bad_geometry .* 'd3'"):
        _run_cli(
            root, "publish {lookup_mapping} {lookup_codes} --tenants demo --strict"
        )
    assert list_data_files(root / "warehouse/layers") == files_before != set()


def test_incremental_publish_skips_up_to_date_views(root, warehouse):
    files_before = list_data_files(root / "warehouse", "*/*/table=v_*/*")
    _run_cli(root, "publish {lookup_mapping} {lookup_codes} --only-changed")
    assert (
        list_data_files(root / "warehouse", "*/*/table=v_*/*") == files_before != set()
    )


def test_convert_writes_typed_tables_and_logs_invalid_values(root, warehouse):
    _run_cli(root, "convert {model} --run-id typed")
    typed_df = warehouse.typed_tables.table("demo", "desordre")
    assert typed_df.select("_id", "prdebut").dropna().collect() == [("d1", 5.5)]
    rejected_df = warehouse.invalid_values.read("typed")
    assert_rows(
        rejected_df.select("_id", "column_name", "value"), [("d2", "prdebut", "n/c")]
    )


def test_export_overwrites_previous_output(spark, root, warehouse):
    _run_cli(root, "export --output {root}/features")
    export = FeatureExport(spark, f"{root}/features")
    assert export.read().count() == warehouse.layers.rows().count() == 5
    (part_file,) = root.glob("features/tenant=demo/layer=v_desordre_l/part-*")
    assert json.loads(part_file.read_bytes()) == {
        "type": "Feature",
        "id": "d2",
        "tenant": "demo",
        "layer": "v_desordre_l",
        "geometry": {"type": "MultiLineString", "coordinates": [[[1, 1], [4, 5]]]},
        "properties": {"gid": 1, "designation": 'demo Éboulis "a"\n', "linearid": "t2"},
    }
    export.replace(
        warehouse.layers.rows().filter("cells['_id'] NOT IN ('d2', 'd6')"), ["demo"]
    )
    lines = [
        line
        for part in root.glob("features/**/part-*")
        for line in part.read_bytes().splitlines()
    ]
    assert sorted(json.loads(line)["id"] for line in lines) == ["d1", "d4", "t1"]
    assert not part_file.parent.exists()


@pytest.mark.parametrize(
    "command", ["convert {model}", "export --output {root}/in_waves"]
)
def test_commands_load_catalog_one_tenant_batch_at_a_time(
    root, warehouse, monkeypatch, command
):
    monkeypatch.setattr("embank.plans.run.TENANTS_PER_WAVE", 1)
    with mock.patch.object(
        TableStore, "catalog", autospec=True, side_effect=TableStore.catalog
    ) as catalog_spy:
        _run_cli(root, f"{command} --tenants demo other")
    assert [call.args[1] for call in catalog_spy.call_args_list] == [
        ("demo",),
        ("other",),
    ]


def test_consolidate_overwrites_previous_output(spark, root, warehouse):
    command = "consolidate {source_registry} --exports {root} {model} --target {root}/regional --region all"
    _run_cli(root, command)
    consolidated_df = spark.sql(
        "SELECT gid, _id, _tenant, _copies FROM embank_all.v_desordre_p"
    )
    assert_rows(consolidated_df, [(1, "d1", "demo", 1), (2, "d6", "demo", 1)])
    _run_cli(root, command, "without_layers")
    assert spark.sql("SHOW TABLES IN embank_all").filter("NOT isTemporary").isEmpty()


def test_load_registers_source_and_tenant_and_merge_applies_changes(spark, root):
    _run_cli(
        root, "load --exports {root} {model} --source db_demo --tenant new", "second"
    )
    _run_cli(root, "merge {model} --changes {root}/doc_changes.parquet", "second")
    second_warehouse = Warehouse(spark, f"{root}/second")
    assert_rows(second_warehouse.registry.read(), [("db_demo", "new")])
    assert (
        second_warehouse.table("new", "desordre").count()
        == spark.table("embank_new.desordre").count()
        == 5
    )
