"""Streaming ingestion of exported documents into the class tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from embank.functions.binding import is_in
from embank.operators.model import Schemas
from embank.operators.records import (
    LOADED,
    RECORD_KEY,
    TABLE_KEY,
    assign_tenants,
    deduplicate_by_id,
    parse_documents,
    record_candidates,
)
from embank.plans.edits import record_edits
from embank.plans.load import build_empty_tables, sources_by_tenant
from embank.plans.run import Run, batch_tenants
from embank.sources.scratch import collect_distinct_keys, stage
from embank.sources.warehouse import Warehouse
from embank.streaming.sinks import StreamConfig


def append_documents(
    warehouse: Warehouse, documents: DataFrame, schemas: Schemas, run: Run
) -> None:
    """Append the records from ``documents(tenant, source_db, doc_id, doc)`` that their tenant does not have yet.

    Records are deduplicated against the stored IDs, so duplicates are ignored however late they arrive, even in a
    replayed batch, and the stream needs no state that grows with the warehouse. If IDs collide after case folding, the
    first to arrive is kept.
    """
    parsed = stage(parse_documents(documents, schemas))
    skipped = parsed.filter(col("status") != LOADED).drop("cells")
    if not skipped.isEmpty():
        warehouse.skipped_documents.add(run.id, skipped.distinct())
    key = list(RECORD_KEY)
    sources = sources_by_tenant(parsed)
    for tenant_batch in batch_tenants(sources):
        incoming = record_candidates(
            parsed.filter(is_in("tenant", tenant_batch)), "cells"
        )
        # Appended files are visible immediately, so record the edits first, in a separate update.
        with warehouse.updating(tenant_batch) as update:
            # Semi-join the stored IDs to the batch first, to avoid shuffling them when the batch is small.
            existing = warehouse.records(
                update.current(warehouse.tables), columns=()
            ).join(incoming, key, "left_semi")
            new_records = stage(
                deduplicate_by_id(incoming).join(existing, key, "left_anti")
            )
            table_keys = collect_distinct_keys(new_records, *TABLE_KEY)
            empty_tables = build_empty_tables(
                {tenant: sources[tenant] for tenant in tenant_batch}, schemas, run
            )
            tables = [table for table in empty_tables if table.key in table_keys]
            record_edits(
                warehouse, update, tables, warehouse.records([]), new_records, run
            )
        with warehouse.updating(tenant_batch) as update:
            update.append(warehouse.tables, new_records, tables)


def start_loading(
    documents: DataFrame,
    warehouse: Warehouse,
    registry: DataFrame,
    schemas: Schemas,
    config: StreamConfig,
    run_id: str = "stream",
) -> StreamingQuery:
    """Load a stream of ``(source_db, doc_id, doc)``. Skipped documents are quarantined under ``run_id``."""
    return config.start(
        assign_tenants(documents, registry),
        lambda batch: append_documents(warehouse, batch, schemas, Run(run_id)),
    )
