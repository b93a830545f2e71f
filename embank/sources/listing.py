"""The manifest of a warehouse's table definitions, for sessions without a persistent catalog."""

import dataclasses
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, inline

from embank.operators.ordering import first_per_key
from embank.sources.folders import folder_name_expr, folder_name, glob_relative_paths
from embank.sources.scratch import create_metadata_df
from embank.sources.writers import replacing

STRING_TYPE = "string"
NO_ROWS = "none"

_SCHEMA = (
    "tenant string, generation bigint, tables array<struct<"
    "name: string, columns: map<string,string>, origin: string, stamped_on: string, kind: string, slot: string>>"
)


@dataclasses.dataclass(frozen=True)
class Table:
    """A table definition. ``columns`` maps names to SQL types, in order. ``origin`` is its source or parent table.

    ``kind`` and ``slot`` are set on write. Writes alternate between slots ``a`` and ``b`` (double buffering), so the
    next version can be written while the current one is read. Empty tables use a slot that is never written.
    """

    tenant: str
    name: str
    columns: dict[str, str]
    origin: str
    stamped_on: str
    kind: str = ""
    slot: str = dataclasses.field(default=NO_ROWS, compare=False)

    @property
    def key(self) -> tuple[str, str]:
        """The ``(tenant, name)`` pair."""
        return self.tenant, self.name

    @property
    def has_rows(self) -> bool:
        """Whether any rows are stored."""
        return self.slot != NO_ROWS

    @property
    def folder(self) -> str:
        """The table's partition path, relative to its store."""
        return f"slot={self.slot}/table={folder_name(self.name)}/tenant={folder_name(self.tenant)}"

    def emptied(self) -> "Table":
        """Return a copy of this definition marked as empty."""
        return dataclasses.replace(self, slot=NO_ROWS)


def encode_column_name(column: str) -> str:
    """Encode a column name for use in files and SQL.

    Names come from the data and can be arbitrary, so punctuation and uppercase letters are percent-encoded. Empty
    names and partition column names get a trailing ``%``.
    """

    def escape(character: str) -> str:
        is_safe = character in "_@" or (
            character.isalnum() and character.upper().lower() == character
        )
        return (
            character
            if is_safe
            else "".join(f"%{byte:02x}" for byte in character.encode())
        )

    return "".join(map(escape, column)) + "%" * (
        column in ("", "slot", "table", "tenant")
    )


def build_storage_ddl(columns: Mapping[str, str]) -> str:
    """Build the DDL schema string for the columns, using their encoded storage names."""
    return ", ".join(
        f"`{encode_column_name(column)}` {sql_type}"
        for column, sql_type in columns.items()
    )


class TableManifest:
    """A Parquet table with one row per tenant, containing all of that tenant's table definitions.

    Writes alternate between two partitions per tenant, so a failed write leaves the previous generation intact.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location

    def frame(self, tenants: Iterable[str] | None = None) -> DataFrame:
        """Return the :class:`Table` fields for the given tenants (default: all). Other tenants' rows are not read."""
        latest_df = first_per_key(self._copies(tenants), ["tenant"], desc("generation"))
        return latest_df.select("tenant", inline("tables"))

    def read(
        self, tenants: Iterable[str] | None = None
    ) -> tuple[list[Table], dict[str, int]]:
        """Collect the :meth:`frame` definitions and each tenant's generation to the driver for job planning."""
        latest_by_tenant = {
            row["tenant"]: row
            for row in self._copies(tenants).toArrow().sort_by("generation").to_pylist()
        }
        tables = [
            Table(tenant, **entry | {"columns": dict(entry["columns"])})
            for tenant in sorted(latest_by_tenant)
            for entry in latest_by_tenant[tenant]["tables"]
        ]
        return tables, {
            tenant: row["generation"] for tenant, row in latest_by_tenant.items()
        }

    def write(self, tables: Sequence[Table], generations: Mapping[str, int]) -> None:
        """Write a new generation for each tenant in ``generations``, containing only the given tables."""
        rows = {
            tenant: dict(tenant=tenant, generation=generation, tables=[])
            for tenant, generation in generations.items()
        }
        for table in sorted(tables, key=lambda table: (table.kind, table.name)):
            rows[table.tenant]["tables"].append(vars(table))
        partition_columns = {
            "copy": col("generation") % 2,
            "owner": folder_name_expr(col("tenant")),
        }
        manifest_df = create_metadata_df(
            self._spark, rows.values(), _SCHEMA
        ).withColumns(partition_columns)
        replacing(manifest_df, *partition_columns).parquet(self._location)

    def _copies(self, tenants: Iterable[str] | None) -> DataFrame:
        owner_glob = (
            "*" if tenants is None else f"{{{','.join(map(folder_name, tenants))}}}"
        )
        folders = glob_relative_paths(
            self._spark, self._location, f"copy=*/owner={owner_glob}"
        )
        if not folders:
            return create_metadata_df(self._spark, [], _SCHEMA)
        return self._spark.read.schema(_SCHEMA).parquet(
            *(f"{self._location}/{folder}" for folder in folders)
        )
