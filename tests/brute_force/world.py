"""In-memory snapshot of the input tables and the records and views derived from them."""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from types import SimpleNamespace
from xml.etree import ElementTree

import pyarrow.parquet as pq

from tests.brute_force.values import (
    Shape,
    fold,
    group_by,
    infer_column_kind,
    parse_json,
    to_array,
    to_code,
    to_point,
    to_shape,
    to_text,
)

TECHNICAL_COLUMNS = set(
    "author borne_debut_aval borne_debut_distance borne_fin_aval borne_fin_distance bornedebutid bornefinid "
    "editedgeocoordinate geometrymode latitudemax latitudemin longitudemax longitudemin prdebut prfin systemerepid "
    "valid".split()
)
LAYER_SUFFIXES = {"point": "p", "linestring": "l", "multipolygon": "m"}


@dataclass
class Record:
    tenant: str
    cls: str
    id: str
    doc_id: str
    cells: dict
    keys: set
    strings: set

    def __getitem__(self, column):
        return self.cells.get(column)

    @property
    def shape(self):
        return to_shape(self["geometry"])

    @property
    def kind(self):
        return self.shape and self.shape.kind

    @property
    def anchor(self):
        return to_point(self["positiondebut"]) or (
            self.shape and self.shape.vertices[0]
        )

    @property
    def layer(self):
        return self.kind and f"v_{self.cls}_{LAYER_SUFFIXES[self.kind]}"

    @property
    def drawn(self):
        start = to_point(self["positiondebut"])
        end = to_point(self["positionfin"])
        if self.kind == "point":
            return Shape("POINT", [[[self.anchor]]])
        return (
            Shape("MULTILINESTRING", [[[start, end]]])
            if self.kind == "linestring" and start and end
            else self.shape
        )


def _assign_row_numbers(rows, sort_key):
    for view_rows in group_by(rows, lambda row: (row.tenant, row.view)).values():
        for gid, row in enumerate(sorted(view_rows, key=sort_key), 1):
            row.gid = gid
    return rows


def _extract_cells(element, excluded_keys):
    return (
        {k: to_text(v) for k, v in element.items() if k not in excluded_keys}
        if isinstance(element, dict)
        else {}
    )


class ReferenceSnapshot:
    def __init__(self, folder, documents=None):
        self.folder = folder
        self.documents = documents
        if documents is None:
            self.documents = {
                (row.source_db, row.doc_id): row.doc
                for row in self.table("source_docs")
            }

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    @cached_property
    def classes(self):
        classes = defaultdict(
            lambda: SimpleNamespace(
                files=set(), abstract=False, supertypes=set(), attributes={}
            )
        )
        for file in self.table("model_files"):
            for element in ElementTree.fromstring(file.xml_text.encode()).iter(
                "eClassifiers"
            ):
                if not element.get("name"):
                    continue
                classifier = classes[element.get("name").lower()]
                classifier.files.add(file.file_name)
                classifier.abstract |= element.get("abstract") == "true"
                references = element.get("eSuperTypes", "").split()
                classifier.supertypes |= {
                    name.split("#//")[-1].lower()
                    for name in references
                    if "#//" in name
                }
                for feature in element.findall("eStructuralFeatures"):
                    if not feature.get("name"):
                        continue
                    xsi_type = next(
                        (
                            value
                            for key, value in feature.items()
                            if key.endswith("}type")
                        ),
                        "",
                    )
                    kind = (
                        "reference" if xsi_type.endswith("EReference") else "attribute"
                    )
                    type_ref = feature.get("eType", "")
                    spec = (
                        "containment" if feature.get("containment") == "true" else kind,
                        type_ref.split("#//")[-1].lower() if "#//" in type_ref else "",
                    )
                    name = feature.get("name").lower()
                    classifier.attributes[name] = min(
                        spec, classifier.attributes.get(name, spec)
                    )
        return dict(classes)

    @cached_property
    def hops(self):
        """Inheritance distance from each class to itself and to each of its ancestors."""
        distances = {}
        for name in self.classes:
            distances[name], queue = {name: 0}, [name]
            for current in queue:
                for parent in (
                    self.classes[current].supertypes if current in self.classes else ()
                ):
                    if parent not in distances[name]:
                        distances[name][parent] = distances[name][current] + 1
                        queue.append(parent)
        return distances

    @cached_property
    def inherited(self):
        result = {name: {} for name in self.classes}
        for name, distances in self.hops.items():
            for hops, ancestor in sorted(
                (hops, ancestor) for ancestor, hops in distances.items()
            ):
                if hops <= 5 and ancestor in self.classes:
                    for attribute, spec in self.classes[ancestor].attributes.items():
                        result[name].setdefault(attribute, (ancestor, hops, *spec))
        return result

    @cached_property
    def schemas(self):
        return {
            name: ["_id", *sorted(set(attributes) - {"_id"})]
            for name, attributes in self.inherited.items()
        }

    @cached_property
    def sources(self):
        return dict(
            sorted((row.tenant, row.source_db) for row in self.table("source_registry"))
        )

    def route(self, doc, schemas=None):
        fields = parse_json(doc)
        if not isinstance(fields, dict):
            return None, "malformed"
        if not isinstance(fields.get("@class"), str) or not fields["@class"]:
            return None, "no_class"
        name = fields["@class"][19:]
        if name.startswith("Ref"):
            return name.lower(), "lookup_class"
        if "." in name:
            return name.lower(), "dotted_class"
        return name.lower(), (
            "loaded" if name.lower() in (schemas or self.schemas) else "unknown_class"
        )

    def record(self, tenant, doc_id, doc, schemas=None):
        cls, status = self.route(doc, schemas)
        if status != "loaded":
            return None
        fields = fold(parse_json(doc))
        columns = (schemas or self.schemas)[cls]
        cells = {
            name: to_text(fields[name])
            for name in columns
            if fields.get(name) is not None
        }
        string_keys = {name for name, value in fields.items() if type(value) is str}
        return Record(
            tenant,
            cls,
            fold(doc_id),
            doc_id,
            cells | {"_id": fold(doc_id)},
            set(fields),
            string_keys,
        )

    def load(self, sources, schemas=None):
        records = {}
        by_source = group_by(sorted(self.documents), lambda key: key[0])
        for tenant, source in sources.items():
            for key in by_source.get(source, ()):
                if record := self.record(tenant, key[1], self.documents[key], schemas):
                    records.setdefault((tenant, record.id), record)
        return records

    @cached_property
    def by_id(self):
        return self.load(self.sources)

    @property
    def records(self):
        return list(self.by_id.values())

    @cached_property
    def tables(self):
        return group_by(self.records, lambda record: (record.tenant, record.cls))

    @cached_property
    def spatial_records(self):
        return [
            record for record in self.records if "geometry" in self.schemas[record.cls]
        ]

    def of_class(self, *classes):
        return [record for record in self.records if record.cls in classes]

    def find(self, tenant, cls, record_id):
        record = self.by_id.get((tenant, record_id))
        return record if record and record.cls == cls else None

    @cached_property
    def kinds(self):
        return {
            (tenant, cls, column): infer_column_kind(
                record[column] for record in records
            )
            for (tenant, cls), records in self.tables.items()
            for column in self.schemas[cls]
        }

    def spatial_columns(self, kind):
        return [
            key
            for key, column_kind in self.kinds.items()
            if column_kind == kind
            and "geometry" in self.schemas[key[1]]
            and key[2] not in TECHNICAL_COLUMNS
        ]

    @cached_property
    def layer_attributes(self):
        columns_by_table = defaultdict(list)
        for tenant, cls, column in sorted(self.spatial_columns("scalar")):
            has_start_position = (
                self.kinds.get((tenant, cls, "positiondebut")) == "scalar"
            )
            if column != "geometry" and not (
                has_start_position and column in ("positiondebut", "positionfin")
            ):
                columns_by_table[tenant, cls].append(column)
        return columns_by_table

    def chain(self, tenant, section_id):
        """Traverse section -> levee -> system and return the resolved records and the first unresolved ID, if any."""
        ancestors, parent_id = [], section_id
        for cls, column in (
            ("troncondigue", "digueid"),
            ("digue", "systemeendiguementid"),
            ("systemeendiguement", ""),
        ):
            if not (record := self.find(tenant, cls, parent_id)):
                break
            ancestors.append(record)
            parent_id = record[column]
        return ancestors, parent_id

    def needs_chain(self, record):
        kinds = {
            self.kinds.get((record.tenant, record.cls, column))
            for column in ("designation", "linearid")
        }
        return record.cls != "troncondigue" and kinds == {"scalar"}

    def qualify(self, record):
        """Return the system ID and qualified designation, or None for an orphan record."""
        ancestors, _ = self.chain(record.tenant, record["linearid"])
        if len(ancestors) < 3:
            return None
        prefix = (
            record.tenant
            if ancestors[2]["designation"] is None
            else ancestors[2]["designation"]
        )
        return ancestors[2].id, (
            None
            if record["designation"] is None
            else f"{prefix} {record['designation']}"
        )

    @cached_property
    def qualified(self):
        results = (
            (r, self.qualify(r) if self.needs_chain(r) else (None, r["designation"]))
            for r in self.spatial_records
        )
        return [(record, *result) for record, result in results if result]

    def placement(self, record):
        if not record.shape:
            return "no_geometry" if record["geometry"] is None else "invalid_geometry"
        return (
            "orphan"
            if self.needs_chain(record) and not self.qualify(record)
            else "mapped"
        )

    @cached_property
    def layers(self):
        return {
            (record.tenant, record.layer): record.cls
            for record in self.records
            if record.layer
        }

    @cached_property
    def layer_rows(self):
        rows = [
            SimpleNamespace(
                tenant=r.tenant,
                view=r.layer,
                record=r,
                designation=designation,
                geom=r.drawn,
            )
            for r, _, designation in self.qualified
            if r.layer
        ]
        return _assign_row_numbers(rows, lambda row: row.record.id)

    @cached_property
    def children(self):
        rows = [
            SimpleNamespace(
                tenant=tenant,
                view=f"v_{cls}{column}",
                column=column,
                record=r,
                pos=pos,
                cells=_extract_cells(element, {"_id"}),
            )
            for tenant, cls, column in self.spatial_columns("nested")
            for r in self.tables[tenant, cls]
            for pos, element in enumerate(to_array(r[column]) or (), 1)
        ]
        return _assign_row_numbers(rows, lambda row: (row.record.id, row.pos))

    @staticmethod
    def _views(rows):
        return {
            key: SimpleNamespace(
                rows=view_rows,
                keys=sorted({name for row in view_rows for name in row.cells}),
            )
            for key, view_rows in group_by(
                rows, lambda row: (row.tenant, row.view)
            ).items()
        }

    @cached_property
    def child_views(self):
        views = self._views(self.children)
        for view in views.values():
            view.kinds = {
                key: infer_column_kind(row.cells.get(key) for row in view.rows)
                for key in view.keys
            }
            view.inner_keys = [
                key
                for key in view.keys
                if view.kinds[key] == "nested" and key not in TECHNICAL_COLUMNS
            ]
        return views

    @cached_property
    def grandchildren(self):
        rows = [
            SimpleNamespace(
                tenant=parent.tenant,
                view=parent.view + key,
                key=key,
                parent=parent,
                parent_id=parent.cells.get("id"),
                record=parent.record,
                pos=pos,
                cells=_extract_cells(element, TECHNICAL_COLUMNS | {"_id"}),
            )
            for parent in self.children
            for key in self.child_views[parent.tenant, parent.view].inner_keys
            for pos, element in enumerate(to_array(parent.cells.get(key)) or (), 1)
        ]
        return _assign_row_numbers(
            rows,
            lambda row: (
                row.parent_id is None,
                row.parent_id or "",
                row.pos,
                row.parent.gid,
            ),
        )

    @cached_property
    def grandchild_views(self):
        return self._views(self.grandchildren)

    @cached_property
    def mapping(self):
        rows = (
            (row.cls, row.attribute, row.tableref)
            for row in self.table("lookup_mapping")
        )
        return [
            (row[0].lower(), row[1].lower(), row[2]) for row in rows if None not in row
        ]

    @cached_property
    def codes(self):
        return {(row.tableref, row.code): row for row in self.table("lookup_codes")}

    def tableref(self, cls, column):
        return min(
            (
                ref
                for name, attribute, ref in self.mapping
                if (name, attribute) == (cls, column)
            ),
            default=None,
        )

    @cached_property
    def layer_lookups(self):
        return {
            table: {
                column: ref
                for column in columns
                if (ref := self.tableref(table[1], column)) is not None
            }
            for table, columns in self.layer_attributes.items()
        }

    @cached_property
    def child_lookups(self):
        lookups = {key: {} for key in self.child_views}
        for key, view in self.child_views.items():
            stem = view.rows[0].column[:-1]
            for name in view.keys:
                if refs := [
                    ref
                    for cls, attribute, ref in self.mapping
                    if attribute == name.lower() and stem in cls
                ]:
                    lookups[key][name] = min(refs)
        return lookups

    def layer_label(self, tableref, value):
        entry = self.codes.get((tableref, to_code(value)))
        return (
            f"{entry.abrege}:{entry.libelle}"
            if entry and None not in (entry.abrege, entry.libelle)
            else None
        )

    def child_label(self, tableref, value):
        entry = self.codes.get((tableref, to_code(value)))
        return entry and entry.libelle

    @cached_property
    def changes(self):
        deduplicated = {
            (row.source_db, row.seq): row for row in self.table("doc_changes")
        }
        return [deduplicated[key] for key in sorted(deduplicated)]

    @property
    def tenant_changes(self):
        return [
            (tenant, c)
            for tenant, source in self.sources.items()
            for c in self.changes
            if c.source_db == source
        ]

    @cached_property
    def latest_changes(self):
        return {(change.source_db, change.doc_id): change for change in self.changes}

    @cached_property
    def next_night(self):
        documents = self.documents | {
            key: change.doc for key, change in self.latest_changes.items()
        }
        deleted_keys = {
            key for key, change in self.latest_changes.items() if change.deleted
        }
        return ReferenceSnapshot(
            self.folder,
            {key: doc for key, doc in documents.items() if key not in deleted_keys},
        )
