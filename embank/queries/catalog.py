"""Queries on the column catalog of an existing warehouse."""

from pyspark.sql import DataFrame, SparkSession

from embank.operators import catalog
from embank.operators.profile import profile_populated_columns
from embank.plans.publish import store_relations
from embank.plans.run import Run
from embank.queries.snapshot import Snapshot
from embank.sources.scratch import collect_distinct_keys

# Equivalent DuckDB queries, used to compute the expected results in tests.
SPATIAL_TABLES_SQL = """
    SELECT tenant, table_name, count(DISTINCT column_name)::INTEGER AS n_columns
    FROM catalog_columns
    WHERE NOT starts_with(table_name, 'v_')
    GROUP BY tenant, table_name
    HAVING bool_or(column_name = 'geometry')
"""
VIEW_LEVELS_SQL = """
    SELECT tenant, table_name AS view_name,
           CASE WHEN regexp_full_match(table_name, '(?s)v_.+_[plm]') THEN 'niv0'
                WHEN bool_or(column_name = '_id') THEN 'niv1'
                ELSE 'niv2' END AS level,
           CASE WHEN level = 'niv0' THEN table_name[3:-3] END AS object_name
    FROM catalog_columns
    WHERE starts_with(table_name, 'v_')
    GROUP BY tenant, table_name
"""
VIEW_OWNERS_SQL = f"""
    WITH views AS ({VIEW_LEVELS_SQL})
    SELECT v.tenant, v.view_name, v.level, arg_max(layer.object_name, layer.view_name) AS owner
    FROM views v
    LEFT JOIN views layer ON layer.tenant = v.tenant AND layer.level = 'niv0' AND layer.view_name <= v.view_name
    GROUP BY v.tenant, v.view_name, v.level
"""
VIEW_RELATIONS_SQL = f"""
    WITH views AS ({VIEW_OWNERS_SQL}),
    pairs AS (
        SELECT p.tenant, p.view_name AS parent, c.view_name AS child, p.level AS parent_level, c.level AS child_level
        FROM views p JOIN views c ON c.tenant = p.tenant AND c.owner = p.owner
    )
    SELECT tenant, parent, child, 'r1-' || parent || '-' || child AS relation, '_id' AS parent_key, '_id' AS child_key
    FROM pairs
    WHERE parent_level = 'niv0' AND child_level = 'niv1'
    UNION
    SELECT tenant, parent, child, 'r2-' || parent || '-' || child, 'id', column_name
    FROM pairs JOIN catalog_columns USING (tenant)
    WHERE parent_level = 'niv1' AND child_level = 'niv2' AND table_name = child AND column_name = 'id' || parent
"""


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return Snapshot(spark, data_dir).table("catalog_columns")


def catalog_spatial_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the catalog's base tables that have a geometry column and therefore qualify for views."""
    return catalog.find_spatial_tables(_listing(spark, data_dir))


def classify_catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify catalog views as layers, children or grandchildren based on their names and columns."""
    return catalog.classify_views(_listing(spark, data_dir))


def fill_view_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each catalog view an owner by forward-filling layer object names in view name order."""
    return catalog.infer_view_owners(classify_catalog_views(spark, data_dir))


def link_catalog_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the relations and join keys between catalog views, for use in a map project."""
    catalog_columns = _listing(spark, data_dir)
    tenants = [tenant for (tenant,) in collect_distinct_keys(catalog_columns, "tenant")]
    warehouse = Snapshot(spark, data_dir).new_warehouse()
    return store_relations(
        warehouse, catalog.infer_view_relations(catalog_columns), tenants, Run()
    )


def catalog_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between catalog tables and the current model, counting values stale schemas would drop."""
    snapshot = Snapshot(spark, data_dir)
    return catalog.detect_schema_drift(
        snapshot.table("catalog_columns"),
        snapshot.schemas,
        profile_populated_columns(snapshot.records()),
    )
