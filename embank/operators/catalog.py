"""Infer a warehouse's structure from its column listing ``(tenant, table_name, column_name)``.

The listing holds only metadata, one row per column, so the window functions here never process data rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    last,
    lit,
    substr,
    when,
)

from embank.conventions import LAYER_SUFFIXES, VIEW_PREFIX
from embank.functions.binding import typed_literal
from embank.functions.text import matches, drop_last_chars
from embank.operators.layers import VIEW_KEY
from embank.operators.model import Schemas
from embank.operators.relations import (
    child_relations,
    grandchild_relations,
    parent_id_column,
)

LAYER_LEVEL = "niv0"
CHILD_LEVEL = "niv1"
GRANDCHILD_LEVEL = "niv2"


def _is_view() -> Column:
    return col("table_name").startswith(VIEW_PREFIX)


def find_spatial_tables(listing: DataFrame) -> DataFrame:
    """Return the base tables that have a ``geometry`` column, with their column counts."""
    tables = listing.filter(~_is_view()).distinct().groupBy("tenant", "table_name")
    table_stats = tables.agg(
        count("*").cast("int").alias("n_columns"),
        bool_or(col("column_name") == "geometry").alias("is_spatial"),
    )
    return table_stats.filter("is_spatial").drop("is_spatial")


def classify_views(listing: DataFrame) -> DataFrame:
    """Assign each view a ``level``: layer if it has a layer suffix, else child if it has ``_id``, else grandchild."""
    views = listing.filter(_is_view()).groupBy(
        "tenant", col("table_name").alias("view_name")
    )
    name = col("view_name")
    is_layer = matches(
        name, f"(?s){VIEW_PREFIX}.+(?:{'|'.join(LAYER_SUFFIXES.values())})"
    )
    return views.agg(bool_or(col("column_name") == "_id").alias("has_id")).select(
        *VIEW_KEY,
        when(is_layer, LAYER_LEVEL)
        .when(col("has_id"), CHILD_LEVEL)
        .otherwise(GRANDCHILD_LEVEL)
        .alias("level"),
        when(
            is_layer, substr(drop_last_chars(name, 2), lit(len(VIEW_PREFIX) + 1))
        ).alias("object_name"),
    )


def infer_view_owners(views: DataFrame) -> DataFrame:
    """Infer each classified view's ``owner`` as the object of the nearest layer at or before it in name order."""
    window = (
        Window.partitionBy("tenant")
        .orderBy("view_name")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return views.select(
        *VIEW_KEY,
        "level",
        last("object_name", ignorenulls=True).over(window).alias("owner"),
    )


def infer_view_relations(listing: DataFrame) -> DataFrame:
    """Return the one-to-many relations between listed views that have the same inferred owner."""
    view_owners = infer_view_owners(classify_views(listing))

    def select_level(level: str, role: str) -> DataFrame:
        return view_owners.filter(col("level") == level).select(
            "tenant", "owner", col("view_name").alias(role)
        )

    child_pairs = select_level(LAYER_LEVEL, "parent").join(
        select_level(CHILD_LEVEL, "child"), ["tenant", "owner"]
    )
    columns = listing.withColumnRenamed("table_name", "child").distinct()
    grandchild_columns = select_level(GRANDCHILD_LEVEL, "child").join(
        columns, ["tenant", "child"]
    )
    foreign_keys = select_level(CHILD_LEVEL, "parent").withColumn(
        "column_name", parent_id_column("parent")
    )
    grandchild_pairs = foreign_keys.join(
        grandchild_columns, ["tenant", "owner", "column_name"]
    )
    return child_relations(child_pairs).unionByName(
        grandchild_relations(grandchild_pairs)
    )


def detect_schema_drift(
    listing: DataFrame, schemas: Schemas, profile: DataFrame
) -> DataFrame:
    """Return the columns that differ between listed tables and the model, counting the values lost if missing."""
    column_key = ["tenant", "table_name", "column_name"]
    model_columns = typed_literal(schemas, "map<string,array<string>>")[
        col("table_name")
    ]
    actual = listing.filter(~_is_view()).distinct()
    unexpected = actual.filter(
        ~array_contains(model_columns, col("column_name")).eqNullSafe(True)
    ).select(
        *column_key,
        when(model_columns.isNull(), "unknown_table")
        .otherwise("stale_column")
        .alias("drift"),
    )
    expected = (
        actual.select("tenant", "table_name")
        .distinct()
        .withColumn("column_name", explode(model_columns))
    )
    missing = (
        expected.join(actual, column_key, "left_anti")
        .join(profile.withColumnRenamed("cls", "table_name"), column_key, "left")
        .select(
            *column_key,
            lit("missing_column").alias("drift"),
            coalesce("n_values", lit(0)).alias("n_values"),
        )
    )
    return missing.unionByName(unexpected, allowMissingColumns=True)
