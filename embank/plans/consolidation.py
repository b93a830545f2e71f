"""Consolidate tenant layers into region-wide layers, deduplicating objects across tenants."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, zeroifnull

from embank.functions.maps import make_entry, upsert_entries
from embank.functions.text import ascii_lower
from embank.operators.model import Schemas
from embank.operators.ordering import number_rows
from embank.operators.quality import revision
from embank.operators.records import (
    RECORD_KEY,
    deduplicate_by_id,
    record_candidates,
    route,
)
from embank.plans.run import Run, batch_tenants
from embank.sources.listing import STRING_TYPE, Table
from embank.sources.scratch import collect_distinct_keys, scratch_scope, stage
from embank.sources.table_store import TableStore
from embank.sources.warehouse import Warehouse

# Extra columns in a consolidated layer: the row's source tenant and the number of tenants that have a copy.
PROVENANCE_COLUMNS = {"_tenant": STRING_TYPE, "_copies": "bigint"}


def _resolve_duplicate_ids(
    record_keys: DataFrame, documents: DataFrame, schemas: Schemas
) -> DataFrame:
    """Return ``(_id, winner, n_copies)`` for ids found in multiple tenants, parsing only the documents of those ids."""
    duplicate_ids = stage(
        record_keys.groupBy("_id").count().filter("count > 1").select("_id")
    )
    duplicate_docs = documents.join(
        duplicate_ids, ascii_lower(col("doc_id")) == col("_id"), "left_semi"
    )
    revision_number = revision(col("doc"), col("members")).alias("revision")
    duplicates = record_keys.join(duplicate_ids, "_id", "left_semi")
    with_revision = duplicates.join(
        deduplicate_by_id(
            record_candidates(route(duplicate_docs, schemas), revision_number)
        ),
        list(RECORD_KEY),
        "left",
    )
    winning_tenant = F.max(struct(zeroifnull("revision"), "tenant"))["tenant"].alias(
        "winner"
    )
    return stage(
        with_revision.groupBy("_id").agg(winning_tenant, count("*").alias("n_copies"))
    )


def _read_published_layers(
    store: TableStore,
) -> tuple[dict[tuple[str, str], dict[str, str]], DataFrame, DataFrame]:
    """Return merged schemas by layer name and class, every ``(tenant, _id)`` and all rows, reading tenants in batches."""
    merged_schemas = defaultdict(
        lambda: {"gid": "bigint", "geom": STRING_TYPE, "_id": STRING_TYPE}
    )
    record_keys = store.typed_rows([], {"_id": STRING_TYPE})
    rows = store.identified_rows([])
    for batch in batch_tenants(
        sorted(tenant for (tenant,) in collect_distinct_keys(store.listing(), "tenant"))
    ):
        layers = store.catalog(batch)
        for layer in layers:
            merged_schemas[layer.name, layer.origin] |= layer.columns
        record_keys = record_keys.union(store.typed_rows(layers, {"_id": STRING_TYPE}))
        rows = rows.union(store.identified_rows(layers))
    return merged_schemas, record_keys, rows


def consolidate_layers(
    source: Warehouse,
    documents: DataFrame,
    schemas: Schemas,
    target: Warehouse,
    region: str,
    run: Run,
) -> None:
    """Merge all published layers in ``source`` into the layers of the tenant ``region`` in ``target``.

    Rows are deduplicated by ``_id`` across all layers, keeping the highest revision in ``documents(tenant, doc_id,
    doc)``. Ties go to the tenant that sorts last. Each consolidated layer has the columns of all layers with its name,
    the values of the retained rows and a new ``gid``. The region's existing layers are replaced.
    """
    merged_schemas, record_keys, rows = _read_published_layers(source.layers)
    tables = [
        Table(region, name, columns | PROVENANCE_COLUMNS, cls, run.day)
        for (name, cls), columns in merged_schemas.items()
    ]
    with scratch_scope(), target.updating([region]) as update:
        with_winner = rows.join(
            _resolve_duplicate_ids(record_keys, documents, schemas), "_id", "left"
        )
        numbered = number_rows(
            with_winner.filter("winner IS NULL OR winner = tenant"),
            ["view_name"],
            ["_id"],
        )
        system_columns = {
            "gid": col("gid"),
            "_tenant": col("tenant"),
            "_copies": coalesce("n_copies", lit(1)),
        }
        cells = upsert_entries(
            col("cells"), *map(make_entry, system_columns, system_columns.values())
        ).alias("cells")
        consolidated = numbered.select(lit(region).alias("tenant"), "view_name", cells)
        update.replace(target.layers, consolidated, tables, in_order=True)
        update.drop(update.current(target.layers))
