"""The warehouse: every tenant's class tables and views, plus job logs and quarantine tables."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, map_keys

from embank.session import run_concurrently, apply_tuning_defaults
from embank.sources.journal import Journal, RunJournal
from embank.sources.listing import TableManifest, Table
from embank.sources.sql_names import DATABASE_PREFIX, OBJECT_TYPES, SqlCatalog
from embank.sources.table_store import TableStore
from embank.sources.tables import SCHEMAS
from embank.sources.update import Update


class Warehouse:
    """A warehouse directory on any file system that Spark supports, created on first write.

    Every job registers its tenants' tables and views as ``<sql_prefix><tenant>.<name>`` in the session catalog.
    If ``sql_prefix`` is ``None``, the catalog is not modified.
    """

    def __init__(
        self, spark: SparkSession, root: str, sql_prefix: str | None = DATABASE_PREFIX
    ):
        self.spark = apply_tuning_defaults(spark)
        self.root = root
        self.listing = TableManifest(spark, f"{root}/catalog")
        self.sql_names = (
            None if sql_prefix is None else SqlCatalog(spark, root, sql_prefix)
        )
        create_store = partial(TableStore, spark, root, self.listing)
        self.tables = create_store("tables", "cls")
        self.typed_tables = create_store("typed_tables", "cls")
        self.layers = create_store("layers", "view_name")
        self.children = create_store("children", "view_name")
        self.grandchildren = create_store("grandchildren", "view_name")
        self.base_layers = create_store("base_layers", "view_name")
        self.relations = create_store("relations", "name")
        self.counts = create_store("counts", "name")
        self.edits = create_store("edits", "name")
        self.merged = create_store("merged", "name")
        self.registry = Journal(
            spark,
            f"{root}/registry",
            SCHEMAS["source_registry"],
            ["source_db", "tenant"],
        )
        self.manifest = RunJournal(
            spark,
            f"{root}/log/manifest",
            "tenant string, cls string, status string, source_db string, "
            "n_docs bigint, n_repeats bigint, loaded_at timestamp",
            ["tenant", "cls", "status"],
        )
        self.loads = RunJournal(
            spark,
            f"{root}/log/loads",
            "tenant string, source_db string, loaded_at timestamp",
            ["tenant"],
        )
        self.attempts = RunJournal(
            spark,
            f"{root}/log/attempts",
            "attempt int, started_at timestamp",
            ["attempt"],
        )
        self.completions = RunJournal(
            spark, f"{root}/log/completions", "tenant string, attempt int", ["tenant"]
        )
        self.rejected_requests = Journal(
            spark,
            f"{root}/quarantine/requests",
            SCHEMAS["load_requests"],
            ["source_db", "tenant", "requested_at"],
        )
        self.skipped_documents = RunJournal(
            spark,
            f"{root}/quarantine/documents",
            "tenant string, source_db string, doc_id string, status string, doc string",
            ["tenant", "doc_id"],
        )
        self.invalid_values = RunJournal(
            spark,
            f"{root}/quarantine/values",
            "tenant string, cls string, _id string, column_name string, reason string, value string",
            ["tenant", "_id", "column_name", "reason"],
        )

    def updating(self, tenants: Iterable[str]) -> Update:
        """Begin an update of the given tenants' tables. Usage: ``with warehouse.updating(tenants) as update``."""
        return Update(self.spark, self.listing, self.sql_names, tenants)

    @property
    def view_levels(self) -> tuple[TableStore, TableStore, TableStore]:
        """The view stores, ordered by nesting level."""
        return self.layers, self.children, self.grandchildren

    @property
    def stores(self) -> dict[str, TableStore]:
        """The class table and view stores, keyed by object type."""
        return {
            OBJECT_TYPES[store.kind]: store
            for store in (self.tables, *self.view_levels)
        }

    def records(
        self,
        tables: Iterable[Table] | None = None,
        columns: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read the given class tables and columns (default: all) as ``(tenant, cls, _id, cells)`` records."""
        return self.tables.identified_rows(
            tables, None if columns is None else ["_id", *columns]
        )

    def table(self, tenant: str, name: str) -> DataFrame:
        """Read a tenant's class table or view with its declared columns. Raise ``KeyError`` if it does not exist."""
        for table in reversed(self.listing.read([tenant])[0]):
            if table.name == name and table.kind in OBJECT_TYPES:
                return self.stores[OBJECT_TYPES[table.kind]].open(table)
        raise KeyError(f"Tenant {tenant!r} has no table or view {name!r}")

    def inventory(self) -> DataFrame:
        """Return ``(tenant, object_name, origin, columns, n_rows, object_type, level)`` per class table and view."""
        summaries = run_concurrently(
            self.spark, *(store.summary for store in self.stores.values())
        )
        labelled = (
            summary.withColumns(
                {"object_type": lit(object_type), "level": lit(level).cast("int")}
            )
            for summary, object_type, level in zip(
                summaries, self.stores, (None, 0, 1, 2)
            )
        )
        return reduce(DataFrame.union, labelled).withColumnRenamed("cls", "object_name")

    def column_listing(self) -> DataFrame:
        """Return ``(tenant, table_name, column_name)`` for all class tables and views, as catalog operator input."""
        tables_df = self.listing.frame().filter(col("kind").isin(*OBJECT_TYPES))
        column_name = explode(map_keys("columns")).alias("column_name")
        return tables_df.select("tenant", col("name").alias("table_name"), column_name)
