"""Naming conventions and constants shared by the source documents and published views."""

# Length of the package prefix before the class name in a document's "@class".
CLASS_PREFIX_LENGTH = 19

# Classes with this prefix hold lookup entries, so no table is created for them.
LOOKUP_CLASS_PREFIX = "Ref"

# A class inherits the attributes of ancestors up to this many hops away.
MAX_INHERITANCE_HOPS = 5

# Lambert-93, in metres. Geometry is tagged with it and never reprojected.
SRID = 2154

# Internal attributes excluded from layers and grandchild views.
TECHNICAL_COLUMNS = (
    "author",
    "borne_debut_aval",
    "borne_debut_distance",
    "borne_fin_aval",
    "borne_fin_distance",
    "bornedebutid",
    "bornefinid",
    "editedgeocoordinate",
    "geometrymode",
    "latitudemax",
    "latitudemin",
    "longitudemax",
    "longitudemin",
    "prdebut",
    "prfin",
    "systemerepid",
    "valid",
)

# Child view columns hidden in inspection forms.
HIDDEN_COLUMNS = ("@class", "valid", "photos")

# Metadata keys present in every document that are not class attributes.
ENVELOPE_KEYS = ("_rev", "@class")

# Classes with a fixed role. The containment hierarchy is system > levee > section > located object.
SYSTEM = "systemeendiguement"
LEVEE = "digue"
SECTION = "troncondigue"
DEFECT = "desordre"
WORK = "prestation"
TREE_STAND = "peuplementvegetation"
STRUCTURES = ("crete", "talusdigue")

# Geometry kinds and their layer name suffixes.
POINT = "point"
LINE = "linestring"
POLYGON = "multipolygon"
LAYER_SUFFIXES = {POINT: "_p", LINE: "_l", POLYGON: "_m"}

VIEW_PREFIX = "v_"

# Urgency codes in ascending order, and the minimum level that counts as urgent.
URGENCY_LEVELS = ("1", "2", "3", "4")
URGENT_LEVEL = 3

# Lookup tables used by the defect reports, and their shared code for "undefined".
URGENCY_LOOKUP = "refurgence"
DEFECT_TYPE_LOOKUP = "reftypedesordre"
UNDEFINED_CODE = "99"
