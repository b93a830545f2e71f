"""Load documents into the warehouse's class tables."""

import dataclasses
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, explode, isnotnull, lit

from embank.functions.binding import is_in
from embank.functions.maps import to_cells
from embank.operators import conversion, quality
from embank.operators.model import Schemas
from embank.operators.records import (
    LOADED,
    TABLE_KEY,
    assign_and_partition_tenants,
    tenant_sources,
)
from embank.plans.edits import clear_edits
from embank.plans.run import Run, batch_tenants
from embank.session import run_concurrently
from embank.sources.listing import STRING_TYPE, Table
from embank.sources.scratch import create_metadata_df, scratch_scope, stage
from embank.sources.table_store import TableStore
from embank.sources.tables import SCHEMAS, read_table
from embank.sources.update import Update
from embank.sources.warehouse import Warehouse

# Per-document load outcomes are written with the class tables, under a name that no loadable class uses.
_OUTCOMES = "load.outcomes"
_OUTCOME_COLUMNS = dict.fromkeys(
    ("source_db", "doc_id", "cls", "status", "doc", "n_copies"), STRING_TYPE
)


def read_registry(warehouse: Warehouse, location: str | None) -> DataFrame:
    """Read the source registry from ``location`` if given, otherwise from the warehouse."""
    return (
        read_table(warehouse.spark, "source_registry", location)
        if location
        else warehouse.registry.read()
    )


def sources_by_tenant(registry: DataFrame) -> dict[str, str]:
    """Map each registered tenant to its source database, sorted by tenant name."""
    return dict(sorted(tenant_sources(registry).collect()))


def build_empty_tables(
    sources: Mapping[str, str], schemas: Schemas, run: Run
) -> list[Table]:
    """Build an empty table definition with string columns for every tenant and class."""
    column_types = {
        name: dict.fromkeys(columns, STRING_TYPE) for name, columns in schemas.items()
    }
    return [
        Table(tenant, name, columns, source, run.day)
        for tenant, source in sources.items()
        for name, columns in column_types.items()
    ]


def replace_class_tables(
    update: Update, store: TableStore, written_tables: Sequence[Table]
) -> None:
    """Overwrite the tenants' class tables. Existing tables that receive no rows are truncated, not dropped."""
    tables = {table.key: table.emptied() for table in update.current(store)}
    tables |= {
        table.key: table
        for table in written_tables
        if table.has_rows or table.key in tables
    }
    update.put(store, list(tables.values()))


def log_load(
    warehouse: Warehouse, outcomes: DataFrame, registry: DataFrame, run: Run
) -> None:
    """Log each tenant's source database and document outcome counts for this run."""
    entries = {
        warehouse.manifest: quality.count_outcomes(outcomes),
        warehouse.loads: tenant_sources(registry),
    }
    write_tasks = (
        partial(log.add, run.id, df.withColumn("loaded_at", run.timestamp))
        for log, df in entries.items()
    )
    run_concurrently(warehouse.spark, *write_tasks)


def load_tenants(
    warehouse: Warehouse,
    documents: DataFrame,
    registry: DataFrame,
    schemas: Schemas,
    run: Run,
) -> None:
    """Overwrite the class tables of each tenant in ``registry`` with its source's documents.

    ``documents`` has the columns ``(source_db, doc_id, doc)``. Skipped documents are quarantined with a reason, and
    the run is logged. Each document is shuffled once and parsed once, and its record is written by the task that
    parsed it.
    """
    sources = sources_by_tenant(registry)
    for batch in batch_tenants(sources):
        batch_registry = registry.filter(is_in("tenant", batch))
        with scratch_scope(), warehouse.updating(batch) as update:
            batch_sources = {tenant: sources[tenant] for tenant in batch}
            tables = build_empty_tables(batch_sources, schemas, run)
            outcomes = _write_class_tables(
                warehouse,
                update,
                assign_and_partition_tenants(documents, batch_sources),
                tables,
                schemas,
                run,
            )
        run_concurrently(
            warehouse.spark,
            partial(
                warehouse.skipped_documents.add,
                run.id,
                outcomes.filter(col("status") != LOADED),
            ),
            partial(log_load, warehouse, outcomes, batch_registry, run),
        )


def _write_class_tables(
    warehouse: Warehouse,
    update: Update,
    documents: DataFrame,
    tables: list[Table],
    schemas: Schemas,
    run: Run,
) -> DataFrame:
    """Write the class tables and return the load outcome of each distinct document."""
    parsed = quality.records_and_outcomes(documents, schemas).withColumnRenamed(
        "cls", "table"
    )
    table_name = coalesce("table", lit(_OUTCOMES)).alias("cls")
    cells = coalesce("cells", to_cells(_OUTCOME_COLUMNS)).alias("cells")
    outcome_tables = [
        Table(tenant, _OUTCOMES, _OUTCOME_COLUMNS, run.id, run.day)
        for tenant in update.tenants
    ]
    tables = [table for table in tables if table.name != _OUTCOMES]
    rows = parsed.select("*", "outcome.*").select("tenant", table_name, cells)
    written_tables = update.write(
        warehouse.tables, rows, outcome_tables + tables, in_order=True
    )
    replace_class_tables(
        update, warehouse.tables, written_tables[len(outcome_tables) :]
    )
    clear_edits(warehouse, update, update.tenants)
    outcomes = warehouse.tables.typed_rows(
        written_tables[: len(outcome_tables)], _OUTCOME_COLUMNS
    )
    return outcomes.withColumn("n_copies", col("n_copies").cast("bigint"))


def has_source_and_tenant() -> Column:
    """Return a predicate for requests with a non-null source and tenant."""
    return isnotnull("source_db") & isnotnull("tenant")


def register_pairs(warehouse: Warehouse, pairs: DataFrame) -> None:
    """Insert the ``(source_db, tenant)`` pairs that are not already in the warehouse registry."""
    warehouse.registry.add(pairs.select("source_db", "tenant").distinct())


def register_requests(warehouse: Warehouse, requests: DataFrame) -> None:
    """Register each load request's source and tenant, quarantining requests where either is null."""
    register_pairs(warehouse, requests.filter(has_source_and_tenant()))
    warehouse.rejected_requests.add(
        requests.filter(~has_source_and_tenant()).distinct()
    )


def build_single_pair_registry(
    spark: SparkSession, source_db: str, tenant: str
) -> DataFrame:
    """Build a single-row registry for the given source and tenant."""
    return create_metadata_df(
        spark, [{"source_db": source_db, "tenant": tenant}], SCHEMAS["source_registry"]
    )


def load_source(
    warehouse: Warehouse,
    documents: DataFrame,
    source_db: str,
    tenant: str,
    schemas: Schemas,
    run: Run,
) -> None:
    """Overwrite one tenant's data from one source and register the pair. Other tenants are unaffected."""
    registry = build_single_pair_registry(warehouse.spark, source_db, tenant)
    load_tenants(
        warehouse,
        documents.filter(col("source_db") == source_db),
        registry,
        schemas,
        run,
    )
    register_pairs(warehouse, registry)


def store_typed_tables(
    warehouse: Warehouse,
    records: DataFrame,
    text_tables: list[Table],
    types: conversion.DeclaredTypes,
    run: Run,
) -> None:
    """Write the records of ``text_tables`` with the model's declared types, quarantining values that fail to cast."""
    validated = stage(conversion.split_unconvertible(records, types))
    rejected = validated.select(
        "tenant", "cls", "_id", explode("rejected").alias("column_name", "value")
    )
    warehouse.invalid_values.add(run.id, rejected.withColumn("reason", lit("bad_type")))

    def apply_declared_types(table: Table) -> Table:
        declared_types = types.get(table.name, {})
        columns = {
            name: conversion.SQL_TYPES.get(declared_types.get(name), STRING_TYPE)
            for name in table.columns
        }
        return dataclasses.replace(table, columns=columns, stamped_on=run.day)

    store = warehouse.typed_tables
    rows = validated.select(*TABLE_KEY, "cells")
    with warehouse.updating({table.tenant for table in text_tables}) as update:
        replace_class_tables(
            update,
            store,
            update.write(store, rows, map(apply_declared_types, text_tables)),
        )
