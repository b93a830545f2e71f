"""Shared DataFrame helpers for corpus operators: text cleanup, row keys, result columns, UDFs and broadcasts."""

import dataclasses
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    split,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType


def sanitize_text(col_name: str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(col_name).cast("string"), lit("")))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return array_remove(split(text, r"\s+"), "")


def document_key() -> Column:
    """Return a composite key of id and text hash that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64(col("text").cast("string")).alias("text_hash"))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with an input column."""
    return f"_{uuid.uuid4().int}"


def with_result_columns(df: DataFrame, results: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns of the same names."""
    temp_col = temp_column_name()
    temp_df = df.withColumn(temp_col, results)
    return temp_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in temp_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def pack_other_columns(df: DataFrame, *excluded_cols: str) -> Column:
    """Pack all columns except ``excluded_cols`` into a struct."""
    return struct(
        *(
            col(f"`{name.replace('`', '``')}`")
            for name in df.columns
            if name not in excluded_cols
        )
    )


def apply_preserving_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` with all but ``input_cols`` packed into a struct, then restore exactly the original columns."""
    packed_col = temp_column_name()
    result_df = transform(
        df.select(*input_cols, pack_other_columns(df, *input_cols).alias(packed_col))
    )
    return result_df.select(
        *(
            name if name in input_cols else col(packed_col)[name].alias(name)
            for name in df.columns
        )
    )


def join_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    output_col: str,
    how: str = "left",
) -> DataFrame:
    """Join a two-column (key, value) lookup table, adding its value as ``output_col``."""
    lookup_key = temp_column_name()
    return df.join(
        lookup_df.toDF(lookup_key, output_col), join_key == col(lookup_key), how
    ).drop(lookup_key)


def make_row_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a row-wise Python function in an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return arrow_udf(apply, return_type)


@dataclasses.dataclass(frozen=True)
class _DeferredCall:
    """A placeholder that unpickles as the result of ``build(*arguments)``."""

    build: Callable
    arguments: tuple

    def __reduce__(self) -> tuple:
        return self.build, self.arguments


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object using cloudpickle. A plain broadcast would need its class installed on the executors."""
    return spark.sparkContext.broadcast(
        _DeferredCall(pickle.loads, (cloudpickle.dumps(value),))
    )


def broadcast_table(df: DataFrame, *sort_cols: Column) -> Broadcast:
    """Broadcast a DataFrame of bounded size as an Arrow table.

    A single task compresses the rows, and they stay compressed until a Python worker needs them.
    """
    schema = to_arrow_schema(df.schema)

    def serialize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stream = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            stream, schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
        ) as writer:
            for batch in batches:
                writer.write_batch(batch.cast(schema))
        yield pa.record_batch({"packed": [stream.getvalue().to_pybytes()]})

    def deserialize(*streams: bytes) -> pa.Table:
        batches = [batch for stream in streams for batch in pa.ipc.open_stream(stream)]
        return pa.Table.from_batches(batches, schema).combine_chunks()

    serialized_rows = (
        df.repartition(1)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(serialize, "packed binary")
        .collect()
    )
    return broadcast_with_code(
        df.sparkSession,
        _DeferredCall(deserialize, tuple(row.packed for row in serialized_rows)),
    )
