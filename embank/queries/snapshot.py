"""A snapshot of the input tables, and the records that queries derive from it."""

from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from embank.conventions import TECHNICAL_COLUMNS
from embank.operators import hierarchy
from embank.operators.model import ClassModel, Schemas, spatial_classes
from embank.operators.records import assign_tenants, build_records, pivot_cells
from embank.operators.views import Lookups
from embank.plans.load import load_tenants
from embank.plans.run import Run
from embank.session import apply_tuning_defaults
from embank.sources.scratch import scratch_folder
from embank.sources.tables import read_table, table_path
from embank.sources.warehouse import Warehouse


class Snapshot:
    """A single export of all sources, with its change feed, registry, class model and lookups."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = apply_tuning_defaults(spark)
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        """Read an input table by name."""
        return read_table(self.spark, name, table_path(self.folder, name))

    @cached_property
    def documents(self) -> DataFrame:
        """The exported documents as ``(source_db, doc_id, doc)``."""
        return self.table("source_docs")

    @cached_property
    def changes(self) -> DataFrame:
        """The document changes since the export."""
        return self.table("doc_changes")

    @cached_property
    def registry(self) -> DataFrame:
        """The registered ``(source_db, tenant)`` pairs."""
        return self.table("source_registry")

    @cached_property
    def coding(self) -> Lookups:
        """The lookup mapping and codes."""
        return Lookups(self.table("lookup_mapping"), self.table("lookup_codes"))

    @cached_property
    def model(self) -> ClassModel:
        """The class model."""
        return ClassModel(self.table("model_files"))

    @cached_property
    def schemas(self) -> Schemas:
        """The columns of each class."""
        return self.model.schemas()

    @property
    def spatial(self) -> list[str]:
        """The classes that have a geometry."""
        return spatial_classes(self.schemas)

    @property
    def asset_classes(self) -> list[str]:
        """The spatial and hierarchy classes, which layers depend on."""
        return [*self.spatial, *hierarchy.CLASSES]

    @property
    def view_columns(self) -> set[str]:
        """The columns available to views: all except the technical columns."""
        return set().union(*self.schemas.values()) - set(TECHNICAL_COLUMNS)

    def records(
        self,
        classes: Iterable[str] | None = None,
        columns: Iterable[str] | None = None,
        documents: DataFrame | None = None,
    ) -> DataFrame:
        """Build all tenants' records from the export or ``documents``, optionally limited by class and column."""
        assigned_df = assign_tenants(
            self.documents if documents is None else documents, self.registry
        )
        return build_records(assigned_df, self.schemas, classes, columns)

    def wide(
        self,
        classes: Iterable[str],
        columns: Iterable[str],
        documents: DataFrame | None = None,
    ) -> DataFrame:
        """Return :meth:`records` with ``columns`` pivoted into top-level columns."""
        columns = list(columns)
        return pivot_cells(self.records(classes, columns, documents), columns)

    def new_warehouse(self, sql_prefix: str | None = None) -> Warehouse:
        """Create an empty scratch warehouse, registered in the session catalog only if ``sql_prefix`` is given."""
        return Warehouse(
            self.spark, scratch_folder(self.spark, "warehouse"), sql_prefix
        )

    def loaded_warehouse(self) -> Warehouse:
        """Create a warehouse and load the export into its class tables."""
        warehouse = self.new_warehouse()
        load_tenants(warehouse, self.documents, self.registry, self.schemas, Run())
        return warehouse
