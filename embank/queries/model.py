"""Queries on the class model."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode

from embank.operators.model import ClassModel
from embank.queries.snapshot import Snapshot
from embank.sources.exports import read_model_files, write_model_files
from embank.sources.scratch import scratch_folder


def _load_class_model(spark: SparkSession, data_dir: str) -> ClassModel:
    model_dir = f"{scratch_folder(spark, 'model')}/files"
    write_model_files(Snapshot(spark, data_dir).table("model_files"), model_dir)
    return ClassModel(read_model_files(spark, model_dir))


def read_model_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the classifiers in the XML model, with their direct supertypes and source files."""
    return _load_class_model(spark, data_dir).classifiers()


def derive_class_schemas(
    spark: SparkSession, data_dir: str, classes: Iterable[str] | None = None
) -> DataFrame:
    """Derive table columns and their ordinal positions for ``classes``, or by default all classes in the XML model."""
    columns = _load_class_model(spark, data_dir).class_columns(classes)
    exploded = columns.select("cls", posexplode("columns").alias("at", "column_name"))
    return exploded.select("cls", "column_name", (col("at") + 1).alias("ordinal"))


def model_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the attributes declared directly on each class, with their kind and type."""
    return Snapshot(spark, data_dir).model.attributes()


def inherit_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each class attribute to the nearest ancestor that declares it."""
    return Snapshot(spark, data_dir).model.inherited_attributes()


def inheritance_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ancestors of each class, including those beyond the inheritance depth limit."""
    return Snapshot(spark, data_dir).model.ancestors()
