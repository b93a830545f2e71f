"""Atomic table replacement: write to the inactive slot, then switch to it."""

import dataclasses
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from embank.functions.maps import to_cells
from embank.sources.folders import make_folder
from embank.sources.listing import TableManifest, Table
from embank.sources.sql_names import SqlCatalog
from embank.sources.table_store import TableStore
from embank.sources.writers import create_append_writer, replacing


class Update:
    """Context manager for one job's changes to a set of tenants. A tenant must have only one writer at a time.

    Rows are written to each table's inactive slot, invisible to readers. Only if the block exits without an error are
    the new definitions committed, atomically per tenant, and the SQL catalog updated. An interrupted job therefore
    leaves every table with either all its old or all its new rows, and rerunning the job is enough to recover.
    """

    def __init__(
        self,
        spark: SparkSession,
        manifest: TableManifest,
        catalog: SqlCatalog | None,
        tenants: Iterable[str],
    ):
        self.tenants = list(tenants)
        self._spark = spark
        self._listing = manifest
        self._names = catalog
        self._before, self._generations = manifest.read(self.tenants)
        self._after = {(table.kind, table.key): table for table in self._before}
        self._appended = []

    def __enter__(self) -> "Update":
        if self._names:
            # An interrupted commit may have left catalog entries pointing at the slots about to be overwritten.
            self._names.point_to(self._names.known(self._generations), self._before)
        return self

    def __exit__(self, exc_type: type | None, *_) -> None:
        if exc_type is None:
            self.switch()

    def current(self, store: TableStore) -> list[Table]:
        """Return the tenants' tables in ``store`` as of the start of the update."""
        return [table for table in self._before if table.kind == store.kind]

    def write(
        self,
        store: TableStore,
        df: DataFrame,
        tables: Iterable[Table],
        in_order: bool = False,
    ) -> list[Table]:
        """Write to the inactive slots and return the tables for :meth:`put`. ``df`` may read the current tables."""
        next_slots = {
            table.key: "b" for table in self.current(store) if table.slot == "a"
        }
        targets = [
            dataclasses.replace(
                table, kind=store.kind, slot=next_slots.get(table.key, "a")
            )
            for table in tables
        ]
        written_keys = store.write(df, targets, replacing, in_order)
        return [
            table if table.key in written_keys else table.emptied() for table in targets
        ]

    def put(self, store: TableStore, written_tables: Sequence[Table]) -> None:
        """Register written tables for commit, replacing any with the same names."""
        for table in written_tables:
            if not table.has_rows:
                make_folder(self._spark, store.location(table))
            self._after[table.kind, table.key] = table

    def drop(self, tables: Iterable[Table]) -> None:
        """Drop current tables from the warehouse, unless this update has already replaced them."""
        for table in tables:
            if self._after.get((table.kind, table.key)) is table:
                del self._after[table.kind, table.key]

    def replace(
        self,
        store: TableStore,
        df: DataFrame,
        tables: Iterable[Table],
        in_order: bool = False,
    ) -> list[Table]:
        """Write the tables with :meth:`write` and register them for commit with :meth:`put`."""
        written_tables = self.write(store, df, tables, in_order)
        self.put(store, written_tables)
        return written_tables

    def replace_single(
        self,
        store: TableStore,
        df: DataFrame,
        tenants: Iterable[str],
        origin: str,
        day: str,
    ) -> list[Table]:
        """Replace each given tenant's only table in ``store`` with its rows from ``df(tenant, ...)``."""
        columns = dict(df.drop("tenant").dtypes)
        cells_df = df.select("tenant", lit(store.kind).alias("name"), to_cells(columns))
        return self.replace(
            store,
            cells_df,
            [Table(tenant, store.kind, columns, origin, day) for tenant in tenants],
        )

    def append(self, store: TableStore, df: DataFrame, tables: Sequence[Table]) -> None:
        """Append staged rows to the tables. Appends to non-empty tables happen in place and are visible immediately."""
        slots = {
            table.key: table.slot for table in self.current(store) if table.has_rows
        }
        non_empty = [
            dataclasses.replace(t, kind=store.kind, slot=slots[t.key])
            for t in tables
            if t.key in slots
        ]
        store.write(df, non_empty, create_append_writer)
        self.put(store, non_empty)
        self._appended += non_empty
        self.replace(store, df, [table for table in tables if table.key not in slots])

    def switch(self) -> None:
        """Commit the changed table definitions and point the SQL catalog at them."""
        tables = list(self._after.values())
        old, new = (
            {(table.tenant, repr(table)) for table in snapshot}
            for snapshot in (self._before, tables)
        )
        new_generations = {
            tenant: self._generations.get(tenant, 0) + 1 for tenant, _ in old ^ new
        }
        if new_generations:
            self._listing.write(
                [table for table in tables if table.tenant in new_generations],
                new_generations,
            )
        if self._names:
            self._names.point_to(self.tenants, tables)
            self._names.reread(self._appended)
