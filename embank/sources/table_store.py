"""Plain Parquet tables, one per tenant and name, in ``<root>/slot=<slot>/table=<name>/tenant=<tenant>/``.

Tables with different schemas are written together using the union of their columns, so the number of jobs does not
grow with the number of tenants. Files may therefore contain extra all-null columns that the table definition omits.
"""

from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    map_keys,
    transform_values,
    zeroifnull,
)

from embank.functions.binding import typed_literal, let, quote_sql_string
from embank.functions.maps import drop_null_values
from embank.session import run_concurrently
from embank.sources.folders import folder_name_expr, folder_name, glob_relative_paths
from embank.sources.listing import (
    TableManifest,
    Table,
    encode_column_name,
    build_storage_ddl,
)
from embank.sources.scratch import (
    StagedPartitions,
    collect_distinct_keys,
    create_metadata_df,
)

# Limits on the distinct columns in a shared scan or write, so that a few wide tables do not widen all the others.
MAX_SCAN_COLUMNS = 128
MAX_WRITE_COLUMNS = 256

_PARTITION_COLUMNS = ("slot", "table", "tenant")
_PARTITION_SCHEMA = "slot string, table string, tenant string"


def _group_by_compatible_schema(
    tables: Iterable[Table], max_columns: int, selected: set[str] | None = None
) -> list[tuple[dict[str, str], list[Table]]]:
    """Group tables with no type conflicts in their ``selected`` columns into ``(merged schema, tables)`` pairs."""
    groups = []
    for table in sorted(tables, key=lambda table: table.name):
        schema = {
            name: sql_type
            for name, sql_type in table.columns.items()
            if selected is None or name in selected
        }
        for merged, members in groups:
            if schema == merged or (
                len(schema | merged) <= max_columns
                and schema | merged == merged | schema
            ):
                merged.update(schema)
                members.append(table)
                break
        else:
            groups.append((schema, [table]))
    return groups


class TableStore:
    """Storage for the tables of one kind. Rows are read and written as ``(tenant, <name_column>, cells)``.

    A DataFrame over a table stays valid after the table is replaced once, but not after a second replacement.
    """

    def __init__(
        self,
        spark: SparkSession,
        warehouse: str,
        manifest: TableManifest,
        kind: str,
        name_column: str,
    ):
        self.kind = kind
        self._spark = spark
        self._root = f"{warehouse}/{kind}"
        self._listing = manifest
        self._name_column = name_column
        self._key_schema = f"tenant string, {name_column} string"

    def location(self, table: Table) -> str:
        """Return the directory that contains a table's files."""
        return f"{self._root}/{table.folder}"

    def listing(self, tenants: Iterable[str] | None = None) -> DataFrame:
        """Return a DataFrame of :class:`Table` fields for the given tenants (default: all)."""
        return self._listing.frame(tenants).filter(col("kind") == self.kind)

    def catalog(self, tenants: Iterable[str] | None = None) -> list[Table]:
        """Return the entries of :meth:`listing` as :class:`Table` objects on the driver."""
        return [
            table for table in self._listing.read(tenants)[0] if table.kind == self.kind
        ]

    def write(
        self,
        df: DataFrame,
        tables: Sequence[Table],
        writer: Callable[..., DataFrameWriter],
        in_order: bool = False,
    ) -> set[tuple[str, str]]:
        """Write rows to the given tables' slots and return the keys of the tables that received rows.

        Rows for other tables are ignored. Set ``in_order`` to skip the shuffle if rows are already ordered by table.
        Otherwise they are rebalanced, which splits a large table across tasks and writes a small one as a single file.
        """
        if not tables:
            return set()
        join_keys = ["tenant", self._name_column]
        groups = _group_by_compatible_schema(tables, MAX_WRITE_COLUMNS)
        entries = (
            dict(
                zip(join_keys, table.key),
                part=group_id,
                place=(table.slot, *map(folder_name, reversed(table.key))),
            )
            | {"_is_own": [name in table.columns for name in fields]}
            for group_id, (fields, members) in enumerate(groups)
            for table in members
        )
        schema = f"{self._key_schema}, part int, place struct<{_PARTITION_SCHEMA}>, _is_own array<boolean>"
        targets_df = create_metadata_df(self._spark, entries, schema)
        routed_df = df.join(broadcast(targets_df), join_keys).select(
            "part", "place.*", "_is_own", "cells"
        )

        def write_group(group_df: DataFrame, fields: dict[str, str]) -> None:
            # Spark map lookups are linear scans, so skip other tables' columns, which make up most of a group.
            columns = (
                f"cast(if(_is_own[{i}], cells[{quote_sql_string(name)}], NULL) AS {sql_type}) AS `{encode_column_name(name)}`"
                for i, (name, sql_type) in enumerate(fields.items())
            )
            sorted_df = (
                group_df
                if in_order
                else group_df.hint("rebalance", *_PARTITION_COLUMNS)
            ).sortWithinPartitions(*_PARTITION_COLUMNS)
            writer(
                sorted_df.selectExpr(*columns, *_PARTITION_COLUMNS), *_PARTITION_COLUMNS
            ).parquet(self._root, compression="zstd")

        existing_files = self._files(tables)
        if len(groups) == 1:
            write_group(routed_df, groups[0][0])
        else:
            staged = StagedPartitions(routed_df)
            group_ids = collect_distinct_keys(staged.all(), "part")
            run_concurrently(
                self._spark,
                *(
                    partial(write_group, staged.part(i), groups[i][0])
                    for (i,) in group_ids
                ),
            )
        # Spark generates unique file names for each write, so new names identify the directories that were written.
        written_dirs = {
            file.rpartition("/")[0] for file in self._files(tables) - existing_files
        }
        return {table.key for table in tables if table.folder in written_dirs}

    def rows(
        self,
        tables: Iterable[Table] | None = None,
        columns: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the given tables and columns (default: all), with non-null values as strings in ``cells``."""
        return self.identified_rows(tables, columns).drop("_id")

    def identified_rows(
        self,
        tables: Iterable[Table] | None = None,
        columns: Iterable[str] | None = None,
    ) -> DataFrame:
        """Return :meth:`rows` with a top-level ``_id`` column, so joins and filters on it need not build ``cells``."""
        non_empty = (
            table
            for table in (self.catalog() if tables is None else tables)
            if table.has_rows
        )
        groups = _group_by_compatible_schema(
            non_empty, MAX_SCAN_COLUMNS, None if columns is None else set(columns)
        )
        if not groups:
            return create_metadata_df(
                self._spark,
                [],
                f"{self._key_schema}, _id string, cells map<string,string>",
            )
        return reduce(DataFrame.union, (self._gather(*group) for group in groups))

    def typed_rows(self, tables: Iterable[Table], columns: dict[str, str]) -> DataFrame:
        """Read ``(tenant, *columns)`` from the given tables, which must all have those columns."""
        projection = (
            col(f"`{encode_column_name(name)}`").alias(name) for name in columns
        )
        return self._scan(
            columns, [table for table in tables if table.has_rows]
        ).select("tenant", *projection)

    def table(self, tenant: str, name: str) -> DataFrame:
        """Read one table with its original column names. Raise ``KeyError`` if it does not exist."""
        return self.open({table.name: table for table in self.catalog([tenant])}[name])

    def open(self, table: Table) -> DataFrame:
        """Read the table for a catalog entry with its original column names."""
        return (
            self._spark.read.schema(build_storage_ddl(table.columns))
            .parquet(self.location(table))
            .toDF(*table.columns)
        )

    def summary(self) -> DataFrame:
        """Return ``(tenant, <name_column>, origin, columns, n_rows)`` per table, counting rows from its files."""
        slot_paths = (
            f"{self._root}/{slot}"
            for slot in glob_relative_paths(self._spark, self._root, "slot=?")
        )
        counts = (
            self._read({}, slot_paths)
            .groupBy(concat_ws("/", *_PARTITION_COLUMNS).alias("folder"))
            .count()
        )
        folder = concat_ws(
            "/", "slot", folder_name_expr(col("name")), folder_name_expr(col("tenant"))
        )
        return (
            self.listing()
            .join(counts, folder == col("folder"), "left")
            .select(
                "tenant",
                col("name").alias(self._name_column),
                "origin",
                map_keys("columns").alias("columns"),
                zeroifnull("count").alias("n_rows"),
            )
        )

    def _files(self, tables: Sequence[Table]) -> set[str]:
        tenants, names = (
            ",".join(set(map(folder_name, values)))
            for values in zip(*(table.key for table in tables))
        )
        return glob_relative_paths(
            self._spark,
            self._root,
            f"slot=?/table={{{names}}}/tenant={{{tenants}}}/part-*",
        )

    def _read(self, fields: dict[str, str], paths: Iterable[str]) -> DataFrame:
        schema = ", ".join(filter(None, [build_storage_ddl(fields), _PARTITION_SCHEMA]))
        if not (paths := list(paths)):
            return create_metadata_df(self._spark, [], schema)
        return (
            self._spark.read.schema(schema)
            .option("basePath", self._root)
            .parquet(*paths)
        )

    def _scan(self, fields: dict[str, str], tables: Sequence[Table]) -> DataFrame:
        """Read the given stored columns, restoring the original ``table`` and ``tenant`` names."""

        def decode_partition(column: str, names: set[str]) -> Column:
            names_by_folder = {
                folder_name(name): name for name in names if folder_name(name) != name
            }
            return coalesce(
                typed_literal(names_by_folder, "map<string,string>")[col(column)],
                column,
            )

        tenant = decode_partition("tenant", {table.tenant for table in tables})
        name = decode_partition("table", {table.name for table in tables})
        return self._read(fields, map(self.location, tables)).withColumns(
            {"tenant": tenant, "table": name}
        )

    def _gather(self, fields: dict[str, str], tables: Sequence[Table]) -> DataFrame:
        string_casts = ", ".join(
            f"string(`{encode_column_name(column)}`)" for column in fields
        )
        column_indexes = typed_literal(
            {column: i for i, column in enumerate(fields)}, "map<string,int>"
        )
        cells = let(
            expr(f"cast(array({string_casts}) as array<string>)"),
            lambda values: transform_values(column_indexes, lambda _, i: values[i]),
        )
        name = col("table").alias(self._name_column)
        record_id = (
            (col("_id") if "_id" in fields else lit(None)).cast("string").alias("_id")
        )
        return self._scan(fields, tables).select(
            "tenant", name, record_id, drop_null_values(cells).alias("cells")
        )
