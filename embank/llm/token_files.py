"""Read and write token ids as entropy-coded blocks that can be decoded independently.

A token directory holds three Parquet tables, so that Spark's writer can commit it on any file system:

``frequencies``  the ``(id, frequency)`` table shared by all blocks, computed over the whole corpus
``blocks``       one file per shard and one row per block: its documents, their lengths and its rANS frame
``shards``       the starting token offset of each shard; written last, so it marks the directory as complete
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrow_udf,
    col,
    monotonically_increasing_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embank.llm import rans
from embank.llm.buffers import (
    as_binaries,
    as_lists,
    flatten_bytes,
    list_offsets,
    lengths_to_offsets,
)
from embank.session import apply_tuning_defaults
from embank.sources.scratch import SMALL_ROW_GROUP_OPTIONS, stage

BLOCK_TOKENS = 1_000_000

_BLOCK_SCHEMA = "shard int, offset bigint, n_tokens bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"


def _pack_token_ids(
    docs: DataFrame, vocab_size: int, end_id: int | None, id_dtype: np.dtype
) -> DataFrame:
    """Return ``(doc_id, packed, row)``, with each document's token ids packed into a binary of ``id_dtype`` values."""

    @arrow_udf("binary")
    def pack(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            ids = id_lists.flatten().fill_null(-1).to_numpy()
            offsets = list_offsets(id_lists)
            if end_id is not None:
                ids = np.insert(ids, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            if ids.min(initial=0) < 0 or ids.max(initial=0) >= vocab_size:
                raise ValueError(f"Token ids must lie between 0 and {vocab_size - 1}")
            yield as_binaries(ids.astype(id_dtype), offsets * id_dtype.itemsize)

    packed = docs.select(col("doc_id").cast("bigint"), pack("ids").alias("packed"))
    return packed.withColumn("row", monotonically_increasing_id())


def _count_ids(packed: DataFrame, vocab_size: int, id_dtype: np.dtype) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            counts += np.bincount(
                flatten_bytes(batch["packed"])[0].view(id_dtype), minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = packed.select("packed").mapInArrow(
        count_partition, "id bigint, n bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _iter_document_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list, list]]:
    """Yield consecutive ``(doc_ids, documents)`` chunks of up to ``max_bytes``, unless a single document is larger."""
    doc_ids, documents, chunk_bytes = [], [], 0
    for batch in batches:
        for doc_id, packed in zip(
            batch["doc_id"].to_pylist(), batch["packed"].to_pylist()
        ):
            if documents and chunk_bytes + len(packed) > max_bytes:
                yield doc_ids, documents
                doc_ids, documents, chunk_bytes = [], [], 0
            doc_ids.append(doc_id)
            documents.append(packed)
            chunk_bytes += len(packed) or 1
    if documents:
        yield doc_ids, documents


def write_token_files(
    docs: DataFrame,
    path: str,
    vocab_size: int,
    end_id: int | None = None,
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Write ``docs(doc_id, ids)`` to a new directory by ascending ``doc_id``, appending ``end_id`` to each document.

    Null ``ids`` are treated as an empty document; a null or out-of-vocabulary token id fails the job. Null ``doc_id``
    sorts first. Rows with the same ``doc_id`` are all written, ordered by content hash. A document longer than
    ``block_tokens`` gets its own block. Other columns are ignored, and empty input still produces a readable directory.
    """
    spark = apply_tuning_defaults(docs.sparkSession)
    id_dtype = np.min_scalar_type(vocab_size - 1)
    packed = stage(_pack_token_ids(docs, vocab_size, end_id, id_dtype))
    frequencies = rans.normalize_frequencies(_count_ids(packed, vocab_size, id_dtype))
    frequency_table = pa.table({"id": np.arange(vocab_size), "frequency": frequencies})
    spark.createDataFrame(frequency_table).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )
    schema = to_arrow_schema(StructType.fromDDL(_BLOCK_SCHEMA))

    def encode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rans.RansCodec(frequencies)
        shard = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, documents in _iter_document_chunks(
            batches, block_tokens * id_dtype.itemsize
        ):
            ids = np.frombuffer(b"".join(documents), id_dtype)
            lengths = [len(document) // id_dtype.itemsize for document in documents]
            block = (shard, offset, len(ids), doc_ids, lengths, codec.encode(ids))
            yield pa.record_batch([[value] for value in block], schema=schema)
            offset += len(ids)

    # The row id only breaks ties between exact duplicates, spreading them across shards to avoid skew.
    sorted_docs = packed.withColumn("content", xxhash64("packed")).orderBy(
        "doc_id", "content", "row"
    )
    blocks = sorted_docs.select("doc_id", "packed").mapInArrow(
        encode_blocks, _BLOCK_SCHEMA
    )
    with_bounds = blocks.withColumns(
        {"first_doc_id": array_min("doc_ids"), "last_doc_id": array_max("doc_ids")}
    )
    with_bounds.write.options(**SMALL_ROW_GROUP_OPTIONS).parquet(
        f"{path}/blocks", compression="none"
    )

    shard_sizes = (
        _read_blocks(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    shard_start = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.parquet(
        f"{path}/shards"
    )


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(
        f"{_BLOCK_SCHEMA}, first_doc_id bigint, last_doc_id bigint"
    ).parquet(f"{path}/blocks")


def read_token_files(
    spark: SparkSession,
    path: str,
    between: tuple[int, int] | None = None,
    as_bytes: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, ids)`` for each document, where ``start`` is its token offset in the corpus.

    ``between`` is an inclusive ``doc_id`` range: blocks outside it are skipped, and decoding within a block starts at
    the nearest checkpoint. A checksum mismatch in a block fails the job. With ``as_bytes``, ``ids`` is a binary of
    little-endian unsigned 32-bit integers instead of an array.
    """
    frequency_table = (
        apply_tuning_defaults(spark).read.parquet(f"{path}/frequencies").toArrow()
    )
    frequencies = frequency_table.sort_by("id")["frequency"].to_numpy()
    # Safe to collect: there is only one row per task that wrote blocks.
    shard_starts = dict(spark.read.parquet(f"{path}/shards").collect())
    blocks = _read_blocks(spark, path)
    if between:
        blocks = blocks.where(
            (col("last_doc_id") >= between[0]) & (col("first_doc_id") <= between[1])
        )

    def is_in_range(doc_id: int | None) -> bool:
        return not between or (
            doc_id is not None and between[0] <= doc_id <= between[1]
        )

    def decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = rans.RansCodec(frequencies)
        for block in (block for batch in batches for block in batch.to_pylist()):
            if indices := [
                i for i, doc_id in enumerate(block["doc_ids"]) if is_in_range(doc_id)
            ]:
                offsets = lengths_to_offsets(block["lengths"])[
                    indices[0] : indices[-1] + 2
                ]
                ids = codec.decode(block["frame"], offsets[0], offsets[-1])
                bounds = offsets - offsets[0]
                yield pa.record_batch(
                    {
                        "doc_id": pa.array(block["doc_ids"], pa.int64()).take(indices),
                        "start": shard_starts[block["shard"]]
                        + block["offset"]
                        + offsets[:-1],
                        "ids": (
                            as_binaries(ids.astype("<u4"), 4 * bounds)
                            if as_bytes
                            else as_lists(ids, bounds)
                        ),
                    }
                )

    return blocks.mapInArrow(
        decode_blocks,
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<int>'}",
    )
