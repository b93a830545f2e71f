"""Per-tenant databases in the Spark catalog, with external tables that point at the warehouse's folders."""

import dataclasses
import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial

from pyspark.sql import SparkSession

from embank.functions.binding import quote_sql_string
from embank.session import simple_explain_mode, run_concurrently
from embank.sources.folders import qualify_path
from embank.sources.listing import Table, build_storage_ddl

DATABASE_PREFIX = "embank_"
# The table kinds that are registered in the catalog, mapped to their object types.
OBJECT_TYPES = {
    "tables": "table",
    "layers": "layer",
    "children": "child",
    "grandchildren": "grandchild",
}

# Patterns for parsing the output of SHOW TABLE EXTENDED.
_DEFINITION_DIGEST_PATTERN = re.compile("embank_definition=([0-9a-f]{32})")
_SIMPLE_PROPERTIES_PATTERN = re.compile(
    r", object_name=(\w+), object_type=(\w+), origin=([\w.-]*)]\n"
)
_COLUMN_PATTERN = re.compile(r"^ \|-- (\S+): ", re.MULTILINE)


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]


def to_sql_identifier(name: str) -> str:
    """Return ``name`` if it is catalog-safe, otherwise a sanitised name with a digest suffix to avoid collisions."""
    if re.fullmatch("(?!.*__)[a-z0-9_]{1,100}", name):
        return name
    return f"{re.sub('[^a-z0-9]', '_', name.lower())[:80]}__{_digest(name)}"


@dataclasses.dataclass(frozen=True)
class CatalogEntry:
    """Catalog metadata for a published table. ``at`` is its qualified name and ``columns`` are its SQL column names."""

    at: str
    columns: list[str]
    object_name: str
    object_type: str
    origin: str


def _get_definition_digests(spark: SparkSession, database: str) -> dict[str, re.Match]:
    """Map each published table to the regex match for its definition digest. User tables have none and are skipped."""
    rows = spark.sql(f"SHOW TABLE EXTENDED IN `{database}` LIKE '*'").collect()
    matches = {
        row.tableName: _DEFINITION_DIGEST_PATTERN.search(row.information)
        for row in rows
        if not row.isTemporary
    }
    return {name: match for name, match in matches.items() if match}


def list_catalog_entries(spark: SparkSession, database: str) -> Iterator[CatalogEntry]:
    """List the published tables of a database using a single ``SHOW TABLE EXTENDED`` statement.

    Its output does not quote properties, so tables with an unusual name or origin fall back to ``SHOW TBLPROPERTIES``.
    """
    for name, digest_match in _get_definition_digests(spark, database).items():
        qualified_name = f"`{database}`.`{name}`"
        description = digest_match.string
        properties_match = _SIMPLE_PROPERTIES_PATTERN.match(
            description, digest_match.end()
        )
        if (
            properties_match
            and properties_match[1] == name
            and "]\n" not in description[properties_match.end() :]
        ):
            metadata = properties_match.groups()
        else:
            properties = dict(
                spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect()
            )
            metadata = (
                properties[key] for key in ("object_name", "object_type", "origin")
            )
        yield CatalogEntry(
            qualified_name,
            _COLUMN_PATTERN.findall(description.rpartition("Schema: root\n")[2]),
            *metadata,
        )


class SqlCatalog:
    """Manages the ``<prefix><tenant>`` databases for the warehouse at ``root``.

    Table properties record each table's original name, object type, source or parent, and write date.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self._spark = spark
        self._root = qualify_path(spark, root)
        self._prefix = prefix

    def database(self, tenant: str) -> str:
        """Return the name of a tenant's database."""
        return to_sql_identifier(self._prefix + tenant)

    def known(self, tenants: Iterable[str]) -> list[str]:
        """Filter ``tenants`` to those that have a database."""
        return [
            tenant
            for tenant in tenants
            if self._spark.catalog.databaseExists(f"`{self.database(tenant)}`")
        ]

    def point_to(self, tenants: Iterable[str], tables: Iterable[Table]) -> None:
        """Sync the tenants' databases to exactly these tables, preserving user-created tables. No Spark job is run.

        Up-to-date tables are skipped. A table with an unchanged schema is repointed in a single statement, so it
        remains available throughout.
        """
        tables_by_tenant = defaultdict(dict)
        for table in sorted(tables, key=lambda table: table.kind):
            if table.kind in OBJECT_TYPES:
                tables_by_tenant[table.tenant][to_sql_identifier(table.name)] = table
        steps = [
            partial(self._align, self.database(tenant), tables_by_tenant[tenant])
            for tenant in set(tenants)
        ]
        with simple_explain_mode(self._spark):
            run_concurrently(self._spark, *steps)

    def reread(self, tables: Iterable[Table]) -> None:
        """Refresh the session's cached file listings for tables that have new files."""
        names = (
            f"`{self.database(table.tenant)}`.`{to_sql_identifier(table.name)}`"
            for table in tables
        )
        run_concurrently(
            self._spark,
            *(partial(self._spark.catalog.refreshTable, name) for name in names),
        )

    def _align(self, database: str, target_tables: dict[str, Table]) -> None:
        sql = self._spark.sql
        sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {quote_sql_string(f'{self._root}/sql/{database}')}"
        )
        current_digests = {
            name: match[1]
            for name, match in _get_definition_digests(self._spark, database).items()
        }
        for name in current_digests.keys() - target_tables.keys():
            sql(f"DROP TABLE `{database}`.`{name}`")
        for name, table in target_tables.items():
            for statement in self._statements(
                f"`{database}`.`{name}`", table, current_digests.get(name, "")
            ):
                sql(statement)

    def _statements(self, name: str, table: Table, current_digest: str) -> list[str]:
        """Return the DDL statements that migrate the definition identified by ``current_digest`` to match ``table``."""
        schema = build_storage_ddl(table.columns)
        location = quote_sql_string(f"{self._root}/{table.kind}/{table.folder}")
        metadata = dict(object_type=OBJECT_TYPES[table.kind], object_name=table.name)
        metadata |= dict(origin=table.origin, day=table.stamped_on)
        metadata["embank_definition"] = target_digest = _digest(schema) + _digest(
            f"{location} {metadata}"
        )
        properties = f"TBLPROPERTIES ({', '.join(f'{key} = {quote_sql_string(value)}' for key, value in metadata.items())})"
        if current_digest == target_digest:
            return []
        if current_digest.startswith(_digest(schema)):
            return [
                f"ALTER TABLE {name} SET LOCATION {location}",
                f"ALTER TABLE {name} SET {properties}",
            ]
        create_statement = f"CREATE TABLE {name} ({schema}) USING parquet LOCATION {location} {properties}"
        return (
            [f"DROP TABLE {name}", create_statement]
            if current_digest
            else [create_statement]
        )
