"""A small set of input tables in which nearly every row is an edge case.

All names, text values and malformed records are synthetic test data.
"""

import datetime
import json

import pyarrow as pa
import pyarrow.parquet as pq

CLASS_PREFIX = "org.demo.doc.model."
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
TABLE_SCHEMAS = {
    "source_docs": {"source_db": _TEXT, "doc_id": _TEXT, "doc": _TEXT},
    "doc_changes": {
        "seq": pa.int64(),
        "source_db": _TEXT,
        "doc_id": _TEXT,
        "deleted": pa.bool_(),
        "changed_at": _TIME,
        "doc": _TEXT,
    },
    "source_registry": {"source_db": _TEXT, "tenant": _TEXT},
    "load_requests": {"source_db": _TEXT, "tenant": _TEXT, "requested_at": _TIME},
    "model_files": {"file_name": _TEXT, "xml_text": _TEXT},
    "lookup_mapping": {"cls": _TEXT, "attribute": _TEXT, "tableref": _TEXT},
    "lookup_codes": {
        "tableref": _TEXT,
        "code": _TEXT,
        "abrege": _TEXT,
        "libelle": _TEXT,
    },
    "catalog_columns": {"tenant": _TEXT, "table_name": _TEXT, "column_name": _TEXT},
}


def write_tables(output_dir, tables):
    """Write every input table as Parquet; tables missing from ``tables`` are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
            row_group_size=50,
        )
    return str(output_dir)


def make_document(doc_id, cls, **fields):
    """Return a (doc_id, doc) pair with the document serialized as JSON."""
    return doc_id, json.dumps(
        {"_id": doc_id, "_rev": "1-a", "@class": CLASS_PREFIX + cls, **fields}
    )


def make_classifier(name, supertypes="", **features):
    def render_feature(feature_name, feature_type):
        kind = "EAttribute" if feature_type.startswith("E") else "EReference"
        containment = ' containment="true"' if feature_type == "Observation" else ""
        return f'<eStructuralFeatures eType="x#//{feature_type}"\n xsi:type="ecore:{kind}" name="{feature_name}"{containment}/>'

    parents = " ".join(f"../core.ecore#//{parent}" for parent in supertypes.split())
    start_tag = (
        f'<eClassifiers eSuperTypes="{parents}" xsi:type="ecore:EClass" name="{name}"'
    )
    content = "".join(map(render_feature, features, features.values()))
    return f"{start_tag}>{content}</eClassifiers >" if content else f"{start_tag}/>"


def make_package(*elements):
    header = '<?xml version="1.0"?>\n<ecore:EPackage xmlns:xsi="urn:xsi" xmlns:ecore="urn:ecore" name="p">'
    return "\n".join([header, *elements, "</ecore:EPackage>"])


MODEL_FILES = [
    (
        "core.ecore",
        make_package(
            make_classifier("Root", tooFar="EString"),
            make_classifier("Trace", "Root", dateMaj="EDate"),
            make_classifier("Blank", "Trace"),
            make_classifier(
                "Element",
                "Blank",
                designation="EString",
                valid="EBoolean",
                author="EString",
            ),
            make_classifier("Spatial", "Element", geometry="EString"),
            make_classifier(
                "Objet",
                "Spatial Undefined",
                linearId="TronconDigue",
                positionDebut="EString",
                positionFin="EString",
                prDebut="EDouble",
                prFin="EDouble",
                coteId="RefCote",
                date_debut="EDate",
                date_fin="EDate",
                commentaire="EString",
                observations="Observation",
            ),
            make_classifier("SystemeEndiguement", "Element", size="EInt"),
            make_classifier(
                "Digue",
                "Element",
                systemeEndiguementId="SystemeEndiguement",
                size="EDouble",
            ),
            make_classifier(
                "TronconDigue",
                "Spatial Element",
                digueId="Digue",
                linearId="Spatial",
                size="EString",
            ),
            make_classifier(
                "Desordre",
                "Objet",
                typeDesordreId="RefType",
                prestationIds="Prestation",
                photos="Observation",
            ),
            make_classifier("Prestation", "Objet", desordreIds="Objet", cout="EDouble"),
            "<!-- <eClassifiers name='Commented'/> -->",
            '<eClassifiers xsi:type="ecore:EClass"><eStructuralFeatures name="lost"/></eClassifiers>',
            "<eClassifiers note='a/> b' name='Side' abstract='true'><eLiterals name='left'/></eClassifiers>",
        ),
    ),
    (
        "dossier/é 2%.ecore",
        make_package(
            "<eSubpackages><eSubpackages>",
            make_classifier(
                "Crete",
                "Objet",
                cote="EString",
                tenant="EString",
                gid="EInt",
                **{"a.b `c`": "EString"},
            ),
            "</eSubpackages></eSubpackages>",
            "<eClassifiers name='Outer &#233;&amp;'><eAnnotations><![CDATA[</eClassifiers>]]>",
            make_classifier("Inner", "Element", inner="EString"),
            "</eAnnotations><eStructuralFeatures name='outer'/><eStructuralFeatures/></eClassifiers>",
            make_classifier("TalusDigue", "Objet"),
            make_classifier("PeuplementVegetation", "Objet"),
            make_classifier("BorneDigue", "Spatial"),
            make_classifier("RefugeFaune", "Objet"),
            make_classifier("DIGUE", "Ping", SIZE="EDate"),
            make_classifier("Ping", "Pong Ping", ping="EString"),
            make_classifier("Pong", "Ping", _id="EString"),
        ),
    ),
]

GEOMETRIES = [
    "POINT (1 2)",
    " point(-0.0000001\t+2.5E1)\n",
    "POINT (1e20 .5)",
    "POINT (1.23456789 5.)",
    "MULTIPOINT ((1 2), 3 4)",
    "LINESTRING (5 5, 5 5)",
    "LineString(0 0,3 4,3 10)",
    "LINESTRING (0 0, 30 0, 30 40, 0 0)",
    "LINESTRING (0 0, 10 5, 20 0, 30 5.001, 40 0, 50 6, 60 6, 70 0)",
    "MULTILINESTRING ((0 0, 3 4), (10 10, 10 12, 10 14))",
    "POLYGON ((0 0, 0 3, 4 0, 0 0))",
    "POLYGON ((600000.1 6700000.1, 600000.11 6700000.1, 600000.11 6700000.11, 600000.1 6700000.1))",
    "POLYGON ((600000.1 6700000.1, 600010.2 6700010.2, 600030.7 6700030.7, 600000.1 6700000.1))",
    "MULTIPOLYGON (((0 0, 9 0, 9 9, 0 9, 0 0), (2 2, 4 2, 4 4, 2 2)) , ((20 20, 21 20, 21 21, 20 20)))",
    "POLYGON ((0 0, 1 0, 0 1, 0 0), (0 0, 4 0, 0 4, 0 0))",
    "POLYGON ((0 0, 4 0, 0 3, 1 1))",
    "POLYGON ((0 0, 4 0, 0 0))",
    "LINESTRING (0 0)",
    "LINESTRING (0 0, NaN NaN)",
    "LINESTRING (0 0, 1e999 0)",
    "LINESTRING (0 0, 1",
    "POINT (1 2, 3 4)",
    "POINT (1 2) x",
    "POINT (1-2)",
    "POINT EMPTY",
    "POINT Z (1 2 3)",
    "SRID=2154;POINT (1 2)",
    "",
    17,
    None,
]

_DEFECT_CLASS_FIELD = f'"@class":"{CLASS_PREFIX}Desordre"'
RAW_DOCUMENTS = [
    None,
    "",
    "null",
    "[]",
    f"[{{{_DEFECT_CLASS_FIELD}}}]",
    f"{{{_DEFECT_CLASS_FIELD}",
    f"{{{_DEFECT_CLASS_FIELD}}} x",
    f"{{{_DEFECT_CLASS_FIELD}}}}}}}",
    f'{{{_DEFECT_CLASS_FIELD}}},"more":{{}}',
    f"{{{_DEFECT_CLASS_FIELD},}}",
    f"{{{_DEFECT_CLASS_FIELD},'a':1}}",
    f'{{{_DEFECT_CLASS_FIELD},"a":NaN}}',
    f'{{{_DEFECT_CLASS_FIELD},"a":TRUE}}',
    f'{{{_DEFECT_CLASS_FIELD},"a":[1,tru],"b":2}}',
    f'{{{_DEFECT_CLASS_FIELD},"a":"line\nbreak"}}',
    f' \r\n{{{_DEFECT_CLASS_FIELD},\n"\\u0044ESIGNATION":"\\u0041\\u00c9 İK \\ud83d\\udea7","linearid":"t1"}}\t',
    f'{{{_DEFECT_CLASS_FIELD},"designation":"a","Designation":"b","designation":"c","prDebut":1.50,"valid":true,"VALID":null}}',
    f'{{"@class":"x",{_DEFECT_CLASS_FIELD},"_rev":7}}',
    f'{{{_DEFECT_CLASS_FIELD},"@class":null,"_rev":"7"}}',
    f'{{"inner":{{{_DEFECT_CLASS_FIELD}}},"@CLASS":"{CLASS_PREFIX}Desordre"}}',
    '{"@class":123456789012345678901234}',
    '{"@class":"123456789012345678901234"}',
    '{"@class":["1234567890123456Desordre"]}',
    '{"@class":"[123456789012345678Desordre"}',
    '{"@class":"short"}',
    '{"@class":""}',
    "{}",
]


def make_observation(name, date, level, *photos, **extra_fields):
    photo_fields = {"photos": list(photos)} if photos else {}
    return {
        "id": name,
        "date": date,
        "urgenceId": f"RefUrgence:{level}",
        "valid": True,
        **photo_fields,
        **extra_fields,
    }


def make_defect(doc_id, x=0, y=0, **fields):
    defaults = {
        "designation": doc_id.upper(),
        "linearId": "t1",
        "geometry": f"POINT ({x} {y})",
    }
    return make_document(doc_id, "Desordre", **defaults | fields)


def make_hierarchy():
    zigzag_coords = ", ".join(f"{1000 + 10 * i} {i % 7 * 3}" for i in range(150))
    return [
        make_document("s1", "SystemeEndiguement", designation="SE-A", size="007"),
        make_document("s2", "SystemeEndiguement", size=1.0),
        make_document("s3", "SystemeEndiguement", designation="", size="1" * 19),
        make_document("g1", "Digue", systemeEndiguementId="S1", size="2024-02-29"),
        make_document("g2", "Digue", systemeEndiguementId="s2", size="2023-02-29"),
        make_document("g3", "Digue", systemeEndiguementId="s3"),
        make_document("g4", "Digue", systemeEndiguementId="g1"),
        make_document(
            "t1",
            "TronconDigue",
            digueId="g1",
            designation="T1",
            geometry="LINESTRING (0 0,0 0,100 0,100 100)",
        ),
        make_document(
            "t2",
            "TronconDigue",
            digueId="g2",
            geometry="MULTILINESTRING ((101 100, 200 100), (300 0, 400 0))",
        ),
        make_document(
            "t3",
            "TronconDigue",
            digueId="g3",
            linearId="t1",
            geometry=f"LINESTRING ({zigzag_coords})",
            size="big",
        ),
        make_document(
            "t4",
            "TronconDigue",
            digueId="g4",
            linearId="s1",
            geometry="LINESTRING (400.6 0.7, 500 0)",
        ),
        make_document("t5", "TronconDigue", geometry="LINESTRING (501.001 0, 600 0)"),
        make_document("t6", "TronconDigue", digueId="nowhere", geometry="POINT (0 0)"),
    ]


def _make_observed_defects():
    photo = {
        "id": "P1",
        "chemin": "Img\\A.JPG",
        "date": "2024-03-01",
        "valid": True,
        "_id": "x",
        "deep": [{"a": 1}],
    }
    history = [
        make_observation(
            "O1", "2024-01-05", 3, photo, photo, suiviId="RefUrgence:1", nombre=2
        ),
        make_observation(
            "o2",
            "2023-06-01",
            1,
            {"chemin": "img/a.jpg", "date": "2024-02-30"},
            evolution="Stable",
        ),
        make_observation("o3", "2024-01-05", "2:x", _id="ignored", always=None),
        make_observation("o4", "2024-13-01", 4),
        make_observation("o5", "2026-01-02", 99),
        make_observation("o6", "", "01"),
    ]
    edge_case_fields = {
        "État": 1,
        "état": 2,
        "": 3,
        "gid": 4,
        "_pos": 5,
        "tenant": 6,
        "a.b": 7,
        "urgence": 8,
        "K": 9,
        "k": 10,
    }
    return [
        make_defect(
            "d1",
            5,
            0,
            observations=history,
            positionDebut="POINT (5 2)",
            typeDesordreId="RefType:1",
            tooFar=1,
        ),
        make_defect(
            "d2",
            observations=[
                make_observation("o1", "2023-01-01", 4, {"chemin": ""}),
                make_observation(None, "", 1, {}),
            ],
        ),
        make_defect(
            "d3",
            observations=[
                7,
                make_observation("o7", "2024-01-01", 2, "x", photo),
                '{"id":"no"}',
                None,
                [],
                "",
            ],
        ),
        make_defect(
            "d4",
            observations=make_observation("lone", "2024-01-01", 4),
            typeDesordreId="RefType:2",
            extra=None,
        ),
        make_defect(
            "d5",
            observations=json.dumps([make_observation("quoted", "2024-01-01", 3)]),
            typeDesordreId="1",
        ),
        make_defect(
            "d6",
            observations='[{"id":"x"}] and prose',
            commentaire="see [{note",
            typeDesordreId="",
        ),
        make_defect(
            "d7",
            observations=[],
            photos=[{}],
            commentaire='Ligne 1\n"Éboulis"\u2028',
            dateMaj="2024-1-1",
        ),
        make_defect(
            "d8",
            observations=[
                make_observation(
                    "o8", "1500-03-01", 1, photos="none", **edge_case_fields
                )
            ],
            linearId="gone",
        ),
        make_defect(
            "d9",
            observations=[{"author": [{"a": 1}], "détails/x": [{"b": 1}]}],
            author=[{"name": "n"}],
        ),
        make_defect(
            "d10",
            geometry="POINT EMPTY",
            observations=[make_observation("o10", "2025-01-01", 4)],
        ),
        make_document(
            "c9",
            "Crete",
            linearId="t1",
            observations=[{"date": "2020-01-01"}, {"date": "2020-01-01\n"}],
        ),
    ]


def _make_positioned_objects():
    intervals = [
        (0, 10),
        (10, 5),
        (20, None),
        (20, "n/c"),
        ("30", "40.5"),
        (None, 5),
        (-1e9, 1e9),
        (41, 42),
        ("1e999", 1),
    ]
    dates = ["2023-11-30", "2024-02-01", "2023-01-15", "2024-02-30", None, "0000-01-01"]
    rings = "(0 0, 40 0, 40 40, 0 40, 0 0), (10 10, 30 10, 30 30, 10 30, 10 10)"
    points = [
        (20, 20),
        (10, 15),
        (40, 40),
        (35, 5),
        (-1, 0),
        (50, 50),
        (250, 60),
        (1500, 9),
        (-150.5, -100),
    ]
    cluster = [
        (0, 0),
        (0, 0),
        (15, 20),
        (-10, 0),
        (40, 20),
        (65, 20),
        (80, 20),
        (80, 21),
        (85, 20),
        (300, 0),
    ]
    return [
        *(
            make_defect(f"r{n}", prDebut=start, prFin=end, linearId=f"t{1 + n // 6}")
            for n, (start, end) in enumerate(intervals)
        ),
        *(
            make_document(f"c{n}", "Crete", prDebut=start, prFin=end, linearId="t1")
            for n, (start, end) in enumerate(intervals)
        ),
        *(
            make_defect(f"m{n}", date_debut=date, date_fin=dates[n - 1])
            for n, date in enumerate(dates)
        ),
        *(
            make_defect(f"h{n}", linearId=section_id)
            for n, section_id in enumerate(
                ["T2", "t3", "t4", "t5", "t6", "g1", "", None]
            )
        ),
        *(
            make_defect(f"p{n}", x, y, linearId=f"t{1 + (x > 99) + (x > 999)}")
            for n, (x, y) in enumerate(points)
        ),
        *(make_defect(f"k{n}", 5000 + x, y) for n, (x, y) in enumerate(cluster)),
        *(
            make_defect(f"far{n}", 50, -distance, linearId=None)
            for n, distance in enumerate([500, 500.0004, 500.001])
        ),
        make_document(
            "v1",
            "PeuplementVegetation",
            geometry=f"POLYGON ({rings})",
            positionFin="POINT (1 1)",
        ),
        make_document(
            "v2",
            "PeuplementVegetation",
            geometry=f"MULTIPOLYGON (({rings}), ((-9e6 1, 9e6 1, 0 9e6, -9e6 1)))",
        ),
        make_document(
            "ta",
            "TalusDigue",
            geometry="POINT (1 1)",
            designation="only orphans",
            linearId="gone",
            prDebut=1,
        ),
        make_document(
            "cx",
            "Crete",
            geometry="POINT (1 1)",
            cote="x",
            coteId="c:1",
            gid=9,
            tenant="t",
            **{"a.b `c`": 1},
        ),
        make_defect(
            "e1",
            geometry="LINESTRING (0 0, 3 4)",
            positionDebut="POINT (1 1)",
            positionFin="POINT (1 1)",
        ),
        make_defect(
            "e2",
            geometry="LINESTRING (0 0, 3 4)",
            positionDebut="POINT (1 1)",
            positionFin="",
            designation=None,
        ),
        make_defect(
            "e3", geometry=None, positionDebut="POINT (1 1)", prDebut=1, linearId="gone"
        ),
        make_defect(
            "e4", positionDebut="MULTIPOINT (1 1)", designation=12, coteId="RefCote:1"
        ),
    ]


def _make_work_documents():
    return [
        make_defect("l1", prestationIds=["W1", "w1", "d1", "none", 5, None]),
        make_defect("l2", prestationIds="w2"),
        make_document("w1", "Prestation", desordreIds=["l2", "w2"], cout="10.5"),
        make_document("w2", "Prestation", desordreIds=["l2", "s1"], cout=1e3),
        make_document("w3", "Prestation", desordreIds=["d2"], cout="1,5"),
        make_document("5", "Prestation", desordreIds=[], cout=5),
    ]


def _make_source_documents():
    main_docs = [
        *make_hierarchy(),
        *_make_observed_defects(),
        *_make_positioned_objects(),
        *_make_work_documents(),
        *((f"raw{n}", doc) for n, doc in enumerate(RAW_DOCUMENTS)),
        *(
            make_document(f"b{n}", "BorneDigue", geometry=wkt)
            for n, wkt in enumerate(GEOMETRIES)
        ),
        *(
            make_document(f"x{n}", cls)
            for n, cls in enumerate(
                ["RefugeFaune", "refugeFaune", "a.B", "Ref.a", "Inconnu"]
            )
        ),
        make_document("TWIN", "Inconnu"),
        # Streaming deduplication keeps the first record to arrive, so these duplicates differ only in one value.
        make_defect("Twin", designation="the least id"),
        make_defect("twin"),
        make_defect("É\U0001f6a7"),
        make_defect("É\uff21"),
    ]
    replica_docs = [
        *make_hierarchy()[:8],
        make_defect("d1", _rev="12-b"),
        make_defect("d2", _rev="1234567890-b"),
        ("raw5", "{"),
    ]
    return [
        *(("main", *row) for row in main_docs + main_docs[::5]),
        *(("z copy/é", *row) for row in replica_docs),
        ("old", *make_defect("d1", _rev="12-c")),
        ("stray", *make_defect("d1")),
        (
            "007",
            *make_document(
                "n1",
                "Desordre",
                designation=[{"a": 1}],
                linearId="t1",
                geometry="POINT (1 1)",
            ),
        ),
    ]


def _make_change_feed():
    def make_rated_defect(doc_id, level, **fields):
        return make_defect(
            doc_id, observations=[make_observation("o", "2026-01-01", level, **fields)]
        )

    changes = [
        make_rated_defect("d1", 3),
        make_rated_defect("d1", 4, meteo="pluie"),
        make_rated_defect("d1", 4, meteo=None),
        ("d1", None),
        make_rated_defect("d1", 3),
        make_rated_defect("d2", 3),
        make_rated_defect("new", 4),
        ("new", None),
        ("g2", None),
        make_document("s1", "SystemeEndiguement", designation="SE-B", size="007"),
        make_document(
            "s3", "SystemeEndiguement", designation="", size="1" * 19, undeclared=1
        ),
        make_document("gone", "TronconDigue", digueId="g3"),
        make_document(
            "c0",
            "Crete",
            designation="now named",
            linearId="t1",
            observations=[3, {"fresh": 1}],
        ),
        make_document("p0", "BorneDigue", geometry="LINESTRING (0 0, 1 1)"),
        make_defect(
            "d4",
            observations={
                "valid": True,
                "urgenceId": "refurgence:4",
                "date": "2024-01-01",
                "id": "LONE",
            },
        ),
        make_defect("r0", prDebut=0.0, prFin=1e1, typeDesordreId="x:1"),
        ("v1", None),
        ("v2", None),
        ("w3", '{"cut'),
        make_document("w2", "Piezometre"),
    ]
    start = datetime.datetime(2026, 1, 1, tzinfo=datetime.UTC)
    step = datetime.timedelta(minutes=20)
    rows = [
        (
            3 * n - 5,
            "main",
            doc_id,
            doc is None or (None, False)[n % 2],
            start + n % 7 * step,
            doc,
        )
        for n, (doc_id, doc) in enumerate(changes)
    ]
    unloaded_source_rows = [
        (1, "stray", "d1", True, None, make_defect("d1")[1]),
        (1, "old", "d1", None, start, None),
    ]
    return rows[::-1] + rows[::2] + unloaded_source_rows


def tables():
    """Return the rows of every input table, keyed by table name."""
    base_time = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
    columns_by_table = {
        "desordre": ["_id", "geometry", "Designation"],
        "voiedigue": ["geometry"],
        "v_a": ["_id"],
        "v__p": ["geometry"],
        "v_desordre_p": ["_id"],
        "v_desordre_m": ["_id"],
        "v_desordreobservations": ["_id", "id"],
        "v_desordreobservationsphotos": ["idv_desordreobservations", "troncon_id"],
        "v_desordrephotos": ["_id"],
        "V_x_p": ["_id"],
    }
    return {
        "source_docs": _make_source_documents(),
        "doc_changes": _make_change_feed(),
        "source_registry": [
            ("main", "demo"),
            ("main", "Démo 2/b"),
            ("z copy/é", ""),
            ("old", ""),
            ("007", "007"),
            ("empty", "DEMO"),
        ],
        "load_requests": [
            ("main", "demo", base_time.replace(month=9)),
            (None, "demo", base_time.replace(month=8)),
            ("stray", None, base_time.replace(month=8)),
            ("stray", "demo", base_time),
            ("stray", "demo", base_time),
            ("stray ", "007", base_time),
        ],
        "model_files": MODEL_FILES,
        "lookup_mapping": [
            ("DESORDRE", "typeDesordreId", "reftypedesordre"),
            ("Desordre", "typedesordreid", "refzz"),
            ("Objet", "coteId", "refcote"),
            ("Crete", "coteId", "refcote"),
            ("Crete", "coteId", None),
            (None, "urgenceId", "a"),
            ("Autre", "urgenceId", "a"),
            ("Observation", "urgenceId", "refurgence"),
            ("AbstractObservation", "urgenceId", "refurgence"),
            ("AbstractObservation", "suiviId", "refurgence"),
        ],
        "lookup_codes": [
            ("reftypedesordre", "1", "ERO", "Érosion"),
            ("reftypedesordre", "2", None, "Fissure"),
            ("refcote", "1", "", "Eau: rive"),
            ("refurgence", "1", "U1", "Faible"),
            ("refurgence", "2", "U2", None),
            ("refurgence", "3", None, "Forte"),
            ("refurgence", "03", None, "Autre"),
        ],
        "catalog_columns": [
            (tenant, name, column)
            for tenant in ("demo", "retired", "demo")
            for name, columns in columns_by_table.items()
            for column in columns
        ],
    }
