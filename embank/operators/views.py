"""Build the final views: decoded, numbered rows and the schema of each tenant's view."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_repeat,
    array_union,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnotnull,
    length,
    lit,
    lower,
    map_filter,
    map_from_arrays,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
)

from embank.conventions import HIDDEN_COLUMNS, VIEW_PREFIX
from embank.functions.binding import is_in
from embank.functions.maps import make_entry, upsert_entries
from embank.operators import hierarchy, layers, lookups
from embank.operators.layers import VIEW_KEY
from embank.operators.profile import layer_attributes
from embank.operators.records import TABLE_KEY, cell
from embank.operators.relations import parent_id_column
from embank.sources.scratch import stage


@dataclass(frozen=True)
class Views:
    """A set of views, held as ``rows(tenant, view_name, cells)`` and ``layouts(tenant, view_name, owner, columns)``.

    ``owner`` is a view's source class or parent view, and ``columns`` pairs its column names with SQL types.
    ``numbered`` holds the rows before decoding, with the ``_id`` of their source records.
    """

    rows: DataFrame
    layouts: DataFrame
    numbered: DataFrame


@dataclass(frozen=True)
class Lookups:
    """Lookup tables for decoding: ``mapping(cls, attribute, tableref)`` and ``codes(tableref, code, abrege, libelle)``."""

    mapping: DataFrame
    codes: DataFrame

    @cached_property
    def fingerprint(self) -> str:
        """An order-independent hash of the lookup rows, used to detect stale stored labels."""
        json_dfs = (
            df.select(to_json(struct("*")).alias("row"))
            for df in (self.mapping, self.codes)
        )
        return f"lookups {DataFrame.union(*json_dfs).agg(F.sum(xxhash64('row').cast('decimal(38)'))).first()[0]}"

    @cached_property
    def spares_ids(self) -> bool:
        """Whether decoding preserves the ``_id`` and ``id`` columns, which link view rows to their source."""
        return self.mapping.filter(
            lower("attribute").rlike(r"(?s)\A_?id(..)?\z")
        ).isEmpty()


def _assemble_views(
    numbered: DataFrame,
    decoded: DataFrame,
    keys: DataFrame,
    system_columns: Sequence[tuple[Column, str, Column]],
) -> Views:
    """Prepend the ``(name, type, value)`` system columns to each view's keys, overriding keys of the same name."""
    cells = upsert_entries(
        col("cells"), *(make_entry(name, value) for name, _, value in system_columns)
    )
    system_names = array(*(name for name, _, _ in system_columns))
    system_fields = array(
        *(make_entry(name, lit(sql_type)) for name, sql_type, _ in system_columns)
    )
    data_fields = transform(
        sort_array(array_except("keys", system_names)),
        lambda key: make_entry(key, lit("string")),
    )
    return Views(
        decoded.select(*VIEW_KEY, cells.alias("cells")),
        keys.select(
            *VIEW_KEY, "owner", concat(system_fields, data_fields).alias("columns")
        ),
        numbered,
    )


def _rename_decoded(
    keys: DataFrame, column_mapping: DataFrame, join_key: Sequence[str]
) -> DataFrame:
    """Replace the names of coded columns in ``keys`` with their output names."""
    names = column_mapping.groupBy(*join_key).agg(
        collect_set("column_name").alias("coded"),
        collect_set("output_name").alias("decoded"),
    )
    renamed = coalesce(array_union(array_except("keys", "coded"), "decoded"), "keys")
    return keys.join(names, list(join_key), "left").withColumn("keys", renamed)


class LayerBuilder:
    """Build layer rows from records, using the ``profile`` of their full tables. ``drawn`` includes orphan records.

    If the section ``chains`` are not provided, the records must include all sections, levees and systems.
    """

    def __init__(
        self,
        records: DataFrame,
        profile: DataFrame,
        spatial_classes: Iterable[str],
        chains: DataFrame | None = None,
    ):
        self._attributes = stage(layer_attributes(profile, spatial_classes))
        self._keys = self._attributes.groupBy(*TABLE_KEY).agg(
            collect_set("column_name").alias("keys")
        )
        is_shown = map_from_arrays("keys", array_repeat(lit(True), size("keys"))).alias(
            "is_shown"
        )
        assets = (
            records.select("*", *map(cell, layers.COLUMNS))
            .join(self._keys.select(*TABLE_KEY, is_shown), list(TABLE_KEY), "left")
            .withColumn(
                "cells",
                map_filter("cells", lambda name, _: col("is_shown")[name].isNotNull()),
            )
            .drop("is_shown")
        )
        self.drawn = stage(layers.draw(assets))
        objects = self.drawn.filter(
            is_in("cls", spatial_classes) & isnotnull("view_name")
        )
        chains = (
            hierarchy.build_section_chains(self.drawn) if chains is None else chains
        )
        self._rows = hierarchy.qualify(
            hierarchy.attach_chains(
                objects,
                chains,
                stage(hierarchy.find_chained_tables_from_profile(profile)),
            )
        )

    def views(
        self, lookup_tables: Lookups, existing_layers: DataFrame | None = None
    ) -> Views:
        """Build the layer views with ``gid``, ``geom`` and the attributes that each tenant uses.

        If the records are only a subset, pass the list of layers as ``existing_layers(tenant, cls, view_name)``.
        """
        existing_layers = (
            layers.list_layers(self.drawn)
            if existing_layers is None
            else existing_layers
        )
        column_mapping = stage(
            lookups.resolve_layer_columns(self._attributes, lookup_tables.mapping)
        )
        display_cells = transform_values(
            "cells",
            lambda name, value: when(
                name == "designation", col("designation")
            ).otherwise(value),
        )
        numbered = layers.number_layers(
            self._rows.select(
                *TABLE_KEY, "view_name", "_id", "geom", display_cells.alias("cells")
            )
        )
        keys = _rename_decoded(
            existing_layers.join(self._keys, list(TABLE_KEY)), column_mapping, TABLE_KEY
        )
        return _assemble_views(
            numbered,
            lookups.decode_cells(
                numbered,
                column_mapping,
                TABLE_KEY,
                lookups.layer_labels(lookup_tables.codes),
            ),
            keys.withColumnRenamed("cls", "owner"),
            [
                (lit("gid"), "bigint", col("gid")),
                (lit("geom"), "string", layers.geom_text()),
            ],
        )


def child_views(
    numbered: DataFrame, keys: DataFrame, lookup_tables: Lookups | None = None
) -> Views:
    """Build the views listed in ``keys(tenant, view_name, owner, keys)`` from numbered child rows.

    Codes are decoded only if ``lookup_tables`` is provided.
    """
    decoded = numbered
    if lookup_tables:
        array_name = substr("view_name", length("owner") + len(VIEW_PREFIX) + 1).alias(
            "column_name"
        )
        exploded_keys = keys.select(
            *VIEW_KEY, array_name, explode("keys").alias("key_name")
        )
        column_mapping = stage(
            lookups.resolve_child_keys(exploded_keys, lookup_tables.mapping)
        )
        decoded = lookups.decode_cells(
            numbered,
            column_mapping,
            VIEW_KEY,
            lookups.child_labels(lookup_tables.codes),
        )
        keys = _rename_decoded(keys, column_mapping, VIEW_KEY)
    system_types = {"gid": "bigint", "_id": "string", "_pos": "int"}
    return _assemble_views(
        numbered,
        decoded,
        keys,
        [(lit(name), sql_type, col(name)) for name, sql_type in system_types.items()],
    )


def grandchild_views(numbered: DataFrame, keys: DataFrame) -> Views:
    """Build views from numbered grandchild rows, like :func:`child_views` but without decoding."""
    system_columns = [
        (lit("gid"), "bigint", col("gid")),
        (parent_id_column("owner"), "string", col("parent_id")),
        (lit("_pos"), "int", col("_pos")),
    ]
    return _assemble_views(
        numbered,
        numbered.withColumnRenamed("parent_view", "owner"),
        keys,
        system_columns,
    )


def format_for_display(view: DataFrame) -> DataFrame:
    """Format a view for inspectors: drop hidden columns and add a ``label`` if it has date and urgency columns."""
    visible = view.drop(*HIDDEN_COLUMNS)
    if not {"date", "urgence"} <= set(view.columns):
        return visible
    return visible.withColumn("label", concat("date", lit(" : "), "urgence"))
