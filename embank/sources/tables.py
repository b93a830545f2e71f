"""Schemas and readers for the input tables, each stored as one Parquet dataset."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "source_docs": "source_db string, doc_id string, doc string",
    "doc_changes": "seq bigint, source_db string, doc_id string, deleted boolean, changed_at timestamp, doc string",
    "source_registry": "source_db string, tenant string",
    "load_requests": "source_db string, tenant string, requested_at timestamp",
    "model_files": "file_name string, xml_text string",
    "lookup_mapping": "cls string, attribute string, tableref string",
    "lookup_codes": "tableref string, code string, abrege string, libelle string",
    "catalog_columns": "tenant string, table_name string, column_name string",
}


def table_path(input_dir: str, name: str) -> str:
    """Return the path of the named input table under ``input_dir``."""
    return f"{input_dir}/{name}.parquet"


def read_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the Parquet data at ``location`` with the declared schema of the named input table."""
    return spark.read.schema(SCHEMAS[name]).parquet(location)
