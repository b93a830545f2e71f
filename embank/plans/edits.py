"""Track the before-images of records that have changed since a tenant's views were built.

Edits are tracked only for tenants with stored counts, and are committed together with the class tables and views. A
job that cannot report its changes, such as a full load, drops the counts so that the next refresh rebuilds the tenant.
"""

from collections.abc import Collection, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json, lit, to_json

from embank.operators.ordering import first_per_key
from embank.operators.records import TABLE_KEY
from embank.plans.run import Run
from embank.sources.listing import STRING_TYPE, Table
from embank.sources.update import Update
from embank.sources.warehouse import Warehouse

_KEY = (*TABLE_KEY, "_id")
_COLUMNS = dict.fromkeys(("cls", "_id", "before"), STRING_TYPE)


def read_pending_edits(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Read ``(tenant, cls, _id, before)`` from the given edit tables. ``before`` is null for inserted records."""
    edits = warehouse.edits.typed_rows(tables, _COLUMNS)
    return edits.withColumn("before", from_json("before", "map<string,string>"))


def clear_edits(warehouse: Warehouse, update: Update, tenants: Collection[str]) -> None:
    """Drop the tenants' edits, along with any of their counts that the update does not replace."""
    current_tables = (
        *update.current(warehouse.edits),
        *update.current(warehouse.counts),
    )
    update.drop(table for table in current_tables if table.tenant in tenants)


def record_edits(
    warehouse: Warehouse,
    update: Update,
    tables: Sequence[Table],
    old_records: DataFrame,
    new_records: DataFrame,
    run: Run,
) -> None:
    """Log the records about to be removed from or written to class tables, keeping each one's earliest before-image."""
    current_schemas = {
        table.key: table.columns for table in update.current(warehouse.tables)
    }
    schema_changed_tenants = {
        table.tenant
        for table in tables
        if current_schemas.get(table.key, table.columns) != table.columns
    }
    clear_edits(warehouse, update, schema_changed_tenants)
    tracked_tenants = {
        table.tenant for table in update.current(warehouse.counts)
    } - schema_changed_tenants
    if not (tenants := tracked_tenants & {table.tenant for table in tables}):
        return
    existing_edits = warehouse.edits.typed_rows(
        (t for t in update.current(warehouse.edits) if t.tenant in tenants), _COLUMNS
    )
    edits = (
        existing_edits.withColumn("turn", lit(0))
        .union(old_records.select(*_KEY, to_json("cells"), lit(1)))
        .union(new_records.select(*_KEY, lit(None), lit(2)))
    )
    update.replace_single(
        warehouse.edits,
        first_per_key(edits, _KEY, "turn").drop("turn"),
        tenants,
        "changes",
        run.day,
    )
