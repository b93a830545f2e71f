"""Small synthetic dataset whose expected tables and views are computed by hand in the tests."""

from embank.operators.views import Lookups
from tests.awkward import make_classifier, make_document, make_package
from tests.frames import frame

MODEL = make_package(
    make_classifier("Element", designation="EString", author="EString"),
    make_classifier("Spatial", "Element", geometry="EString"),
    make_classifier(
        "Desordre",
        "Spatial",
        linearId="TronconDigue",
        positionDebut="EString",
        positionFin="EString",
        typeDesordreId="RefType",
        observations="Observation",
        prDebut="EDouble",
    ),
    make_classifier("TronconDigue", "Spatial", digueId="Digue"),
    make_classifier("Digue", "Element", systemeEndiguementId="SystemeEndiguement"),
    make_classifier("SystemeEndiguement", "Element"),
)

_PHOTOS = [
    {"id": "p1", "chemin": "Img/A.JPG", "valid": True},
    {"id": "p2", "chemin": "Img/B.JPG"},
]
_OBSERVATIONS = [
    {
        "id": "o1",
        "date": "2024-01-05",
        "urgenceId": "RefUrgence:1",
        "valid": True,
        "photos": _PHOTOS,
    },
    {
        "id": "o2",
        "_id": "ignored",
        "urgenceId": "RefUrgence:2",
        "suiviId": "RefUrgence:1",
        "photos": [],
    },
]
HIERARCHY = [
    make_document("se1", "SystemeEndiguement", designation="SE-A"),
    make_document("se2", "SystemeEndiguement"),
    make_document("dg1", "Digue", systemeEndiguementId="se1"),
    make_document("dg2", "Digue", systemeEndiguementId="se2"),
    make_document(
        "t1",
        "TronconDigue",
        designation="T1",
        digueId="dg1",
        geometry="LINESTRING (0 0, 100 0)",
    ),
    make_document("t2", "TronconDigue", designation="T2", digueId="dg2"),
]
DEFECTS = [
    make_document(
        "d1",
        "Desordre",
        designation="D1",
        author="U1",
        extra=1,
        linearId="t1",
        typeDesordreId="RefTypeDesordre:1",
        geometry="LINESTRING (5 0, 5 0)",
        positionDebut="POINT (5 2)",
        prDebut=5.5,
        observations=_OBSERVATIONS,
    ),
    make_document(
        "d2",
        "Desordre",
        designation='ÉBOULIS "A"\n',
        linearId="t2",
        typeDesordreId="RefTypeDesordre:9",
        geometry="LINESTRING (0 0, 3 4)",
        positionDebut="POINT (1 1)",
        positionFin="POINT (4 5)",
        prDebut="n/c",
    ),
    make_document("d3", "Desordre", linearId="t1", geometry="POINT EMPTY"),
    make_document(
        "d4",
        "Desordre",
        designation="D4",
        linearId="t1",
        geometry="POLYGON ((0 0, 4 0, 0 3, 0 0))",
    ),
    make_document(
        "d5",
        "Desordre",
        designation="D5",
        linearId="gone",
        geometry="POINT (8 8)",
        observations=[{"id": "o3"}],
    ),
    make_document(
        "d6", "Desordre", designation="D6", linearId="t1", geometry="POINT (7 7)"
    ),
]
SKIPPED_DOCUMENTS = [
    make_document("x1", "RefUrgence"),
    make_document("x2", "Inconnu"),
    ("x3", '{"_id":"x3","@cl'),
]
LOOKUP_MAPPING = [
    ("Desordre", "typeDesordreId", "reftypedesordre"),
    ("Observation", "urgenceId", "refurgence"),
    ("AbstractObservation", "suiviId", "refurgence"),
]
LOOKUP_CODES = [
    ("reftypedesordre", "1", "ERO", "Erosion"),
    ("refurgence", "1", "FA", "Faible"),
    ("refurgence", "2", "FO", "Forte"),
]
REGISTRY = [("db_demo", "demo"), ("db_other", "other")]


def documents(spark, rows=(*HIERARCHY, *DEFECTS, *SKIPPED_DOCUMENTS)):
    """Create a ``source_docs`` DataFrame containing the given rows for both sources."""
    return frame(
        spark, "source_docs", [(source, *row) for source, _ in REGISTRY for row in rows]
    )


def registry(spark):
    return frame(spark, "source_registry", REGISTRY)


def coding(spark):
    return Lookups(
        frame(spark, "lookup_mapping", LOOKUP_MAPPING),
        frame(spark, "lookup_codes", LOOKUP_CODES),
    )


def changes(spark, *events):
    """Create a change feed for ``db_demo`` from (seq, (doc_id, doc)) tuples. A null doc marks a deletion."""
    rows = [
        (seq, "db_demo", doc_id, doc is None, None, doc)
        for seq, (doc_id, doc) in events
    ]
    return frame(spark, "doc_changes", rows)
