"""Tests for document routing, record building and the class model, using synthetic documents."""

import pytest
from embank.operators.children import build_child_rows, build_grandchild_rows
from embank.operators.model import ClassModel
from embank.operators.records import build_records
from embank.sources.exports import read_model_files
from tests.awkward import (
    MODEL_FILES,
    CLASS_PREFIX,
    make_classifier,
    make_document,
    make_package,
)
from tests.frames import frame

SCHEMAS = {"kiosk": ["_id", "name"], "crete": ["_id", "name"]}


def _collect_records(spark, documents, *filter_args):
    docs_df = frame(
        spark,
        "tenant string, doc_id string, doc string",
        [("t", *row) for row in documents],
    )
    return {
        row["_id"]: (row.cls, row.cells.get("name"))
        for row in build_records(docs_df, SCHEMAS, *filter_args).collect()
    }


def _build_records_with_names(spark, names, build_fn=build_records):
    """Build one record per JSON literal in ``names``, using it as the ``name`` value."""
    docs = [
        ("t", str(i), f'{{"@class":"{CLASS_PREFIX}Kiosk","name":{name}}}')
        for i, name in enumerate(names)
    ]
    return build_fn(
        frame(spark, "tenant string, doc_id string, doc string", docs), SCHEMAS
    )


def test_preserves_numeric_precision_in_records_children_and_grandchildren(spark):
    grandchild_json = '[{"n":1e999,"m":0.12345678901234567891}]'
    child_json = f'[{{"a":12345678901234567890.5,"b":0.0005,"c":{grandchild_json}}}]'
    records_df = _build_records_with_names(
        spark, ["0.12345678901234567891", child_json.upper()]
    )
    assert sorted(row.cells["name"] for row in records_df.collect()) == [
        "0.12345678901234567891",
        child_json,
    ]
    children_df = build_child_rows(records_df)
    assert children_df.first().cells == {
        "a": "12345678901234567890.5",
        "b": "0.0005",
        "c": grandchild_json,
    }
    assert build_grandchild_rows(children_df).first().cells == {
        "n": "1e999",
        "m": "0.12345678901234567891",
    }


def test_id_collision_resolves_to_smallest_loadable_id_before_class_filter(spark):
    documents = [
        make_document("AB", "Unknown"),
        make_document("Ab", "Crete", name="Won"),
        make_document("ab", "Kiosk", name="lost"),
    ]
    assert _collect_records(spark, documents) == {"ab": ("crete", "won")}
    assert _collect_records(spark, documents, ["kiosk"]) == {}


def test_preserves_numeric_notation(spark):
    numbers = [
        "12500000.5",
        "-0.0005",
        "1e999",
        "2.5e-9",
        "123456789012345678901234567890",
        "7",
    ]
    documents = [
        (text, f'{{"@class":"{CLASS_PREFIX}Kiosk","x":["\\"1"],"name":{text}}}')
        for text in numbers
    ]
    assert _collect_records(spark, documents) == {
        text: ("kiosk", text) for text in numbers
    }


@pytest.mark.parametrize("narrowing", [(), (["kiosk"], ["name"])])
def test_resolves_all_class_field_variants(spark, narrowing):
    variants = [
        f'"@class":"{CLASS_PREFIX}KIOSK"',
        f'"@class" :\n "{CLASS_PREFIX}Kiosk"',
        f'"\\u0040cla\\u0073s":"{CLASS_PREFIX}Kiosk"',
        f'"@class":"{CLASS_PREFIX}\\u004biosk"',
        f'"@class":"{CLASS_PREFIX}\N{KELVIN SIGN}iosk"',
        '"@class":"org\\/demo\\"doc.modèl.Kiosk"',
        f'"@class":"{CLASS_PREFIX}Crete","@class":"{CLASS_PREFIX}Kiosk"',
    ]
    documents = [
        (str(i), f'{{{variant},"name":"x"}}') for i, variant in enumerate(variants)
    ]
    assert _collect_records(spark, documents, *narrowing) == {
        doc_id: ("kiosk", "x") for doc_id, _ in documents
    }


@pytest.mark.parametrize("max_hops", [0, 5, 6])
def test_inheritance_stops_at_max_hops(spark, max_hops):
    model_xml = make_package(
        *(
            make_classifier(f"C{n}", f"C{n + 1}", **{f"a{n}": "EString"})
            for n in range(9)
        )
    )
    model = ClassModel(frame(spark, "model_files", [("chain", model_xml)]), max_hops)
    expected = ["_id", *(f"a{n}" for n in range(max_hops + 1))]
    assert model.schemas()["c0"] == expected
    assert model.class_columns(["C0"]).collect() == [("c0", expected)]


def test_schemas_from_ecore_files_match_class_columns(spark, tmp_path):
    for i, (_, xml) in enumerate(MODEL_FILES):
        (tmp_path / f"part{i}.ecore").write_text(xml, encoding="utf-8")
    model = ClassModel(read_model_files(spark, str(tmp_path)))
    assert model.schemas() == dict(model.class_columns().collect())
    assert (
        model.classifiers().filter("cls = 'digue'").first().files
        == "part0.ecore,part1.ecore"
    )
