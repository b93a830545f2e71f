"""Read and write source database exports (JSON Lines, one folder per source) and the class model's XML files.

Each source is stored in ``<root>/source_db=<name>``. A line is either a raw document, identified by its ``_id``, or
*keyed*: ``{"doc_id": ..., "doc": "<text>"}``. The keyed format preserves the id and exact text of malformed documents.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    from_json,
    get_json_object,
    isnull,
    length,
    lit,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    to_json,
    unhex,
    url_decode,
    url_encode,
    when,
)

from embank.functions.binding import with_struct_fields, with_columns_evaluated_once
from embank.functions.json_text import parse_object_members
from embank.sources.folders import (
    exists,
    folder_name_expr,
    folder_name,
    glob_relative_paths,
)
from embank.sources.scratch import create_metadata_df

_FOLDER_PREFIX = "source_db="
_KEYED_LINE_SCHEMA = "doc_id string, doc string"
# Gzip files are not splittable, so keep each small enough for a single task.
_GZIP_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": 50_000,
}


def write_exports(
    documents: DataFrame, root: str, keyed: bool = False, compressed: bool = False
) -> None:
    """Append ``documents(source_db, doc_id, doc)`` to the export folders as new files, gzipped if ``compressed``."""
    if keyed:
        line = to_json(struct("doc_id", "doc"))
    else:
        documents = documents.dropna(subset="doc")
        line = regexp_replace("doc", r"[\r\n]", " ")
    lines = documents.select(
        folder_name_expr(col("source_db")).alias("source_db"), line
    )
    lines.write.mode("append").options(
        **(_GZIP_OPTIONS if compressed else {})
    ).partitionBy("source_db").text(root)


def _tag_with_source(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(source_db, line)`` for lines read from the folder of a registered source."""
    folder = substring_index(
        substring_index("_metadata.file_path", "/", -2), "/", 1
    ).alias("folder")
    expected_folder = concat(
        lit(_FOLDER_PREFIX), folder_name_expr(col("source_db"))
    ).alias("folder")
    sources = registry.select("source_db", expected_folder).distinct()
    return (
        lines.select(folder, col("value").alias("line"))
        .join(sources, "folder")
        .select("source_db", "line")
    )


def read_lines(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Read ``(source_db, line)`` from the folders of the registered sources.

    Sources without a folder are skipped. A missing ``root`` raises, so a mistyped path cannot wipe all tenants' data.
    """
    if not exists(spark, root):
        raise FileNotFoundError(f"No exports at {root}")
    sources = registry.select("source_db").distinct().collect()
    folders = {
        _FOLDER_PREFIX + folder_name(row.source_db) for row in sources
    } & glob_relative_paths(spark, root, "*")
    if not folders:
        return create_metadata_df(spark, [], "source_db string, line string")
    paths = [f"{root}/{folder}" for folder in sorted(folders)]
    return _tag_with_source(spark.read.text(paths, recursiveFileLookup=True), registry)


def stream_lines(
    spark: SparkSession, root: str, registry: DataFrame, **options: str
) -> DataFrame:
    """Streaming version of :func:`read_lines`. Accepts file source options such as ``maxFilesPerTrigger``."""
    reader = spark.readStream.schema("value string").options(**options)
    return _tag_with_source(reader.text(root, recursiveFileLookup=True), registry)


def parse_documents(lines: DataFrame, keyed: bool = False) -> DataFrame:
    """Parse export lines into ``(source_db, doc_id, doc)``, using the line's SHA-256 digest if no id can be parsed."""
    line = col("line")

    def with_digest_fallback(doc_id: Column) -> Column:
        return coalesce(doc_id, concat(lit("sha256:"), sha2(line, 256))).alias("doc_id")

    if not keyed:
        lines_with_id = with_columns_evaluated_once(
            lines, doc_id=with_digest_fallback(get_json_object(line, "$._id"))
        )
        return lines_with_id.select("source_db", "doc_id", line.alias("doc"))
    doc = when(isnull("doc_id"), line).otherwise(col("doc")).alias("doc")
    return with_struct_fields(lines, from_json(line, _KEYED_LINE_SCHEMA)).select(
        "source_db", with_digest_fallback(col("doc_id")), doc
    )


def read_documents(
    spark: SparkSession, root: str, registry: DataFrame, keyed: bool = False
) -> DataFrame:
    """Read ``(source_db, doc_id, doc)`` from the export folders of the registered sources."""
    return parse_documents(read_lines(spark, root, registry), keyed)


def audit_exports(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Count lines, distinct lines, malformed lines and characters for each registered ``(source_db, tenant)``."""
    line = col("line")
    # Group by digest so that only a few bytes per line are shuffled.
    counts = lines.groupBy("source_db", unhex(sha2(line, 256))).agg(
        count("*").alias("n_lines"),
        lit(1).alias("n_distinct"),
        count(when(parse_object_members(line).isNull(), 1)).alias("n_malformed"),
        F.sum(length(line)).alias("n_chars"),
    )
    metric_columns = counts.columns[2:]
    totals = counts.groupBy("source_db").agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
    return registry.join(totals, "source_db", "left").fillna(0, metric_columns)


def write_model_files(files: DataFrame, root: str) -> None:
    """Write each row of ``files(file_name, xml_text)`` as an XML file in the partition ``file_name=<name>``."""
    files.select(
        url_encode("file_name").alias("file_name"), "xml_text"
    ).write.partitionBy("file_name").text(root)


def read_model_files(spark: SparkSession, location: str) -> DataFrame:
    """Read ``(file_name, xml_text)`` from a folder or glob of plain files or :func:`write_model_files` output."""
    files = spark.read.text(location, wholetext=True)
    if "file_name" not in files.columns:
        return files.select("_metadata.file_name", col("value").alias("xml_text"))
    partitioned_df = spark.read.schema("xml_text string, file_name string").text(
        location, wholetext=True
    )
    return partitioned_df.select(
        coalesce(url_decode("file_name"), lit("")).alias("file_name"), "xml_text"
    )
