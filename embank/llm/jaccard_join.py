"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed to one *node* per distinct text.
2. Nodes are shuffled on their band hashes. Two nodes that share such a *bucket* are a candidate pair. Only the
   texts of candidates are fetched.
3. Candidates are assigned to *groups* based on the largest buckets. A large group gets a *core*, the n-grams found in
   most of its members. Jaccard distance obeys the triangle inequality, so the *tight* members, those within half the
   allowed distance of the core, are all linked to each other. Large sets of near duplicates are thus verified in
   linear time.
4. The tight and the remaining members of a group are separately split into *blocks* of bounded size. Two blocks that
   may contain a candidate pair form a *tile*, so each remaining pair is in exactly one tile however many bands it
   shares.
5. Each tile verifies its candidate pairs on their full n-gram sets. It returns a link count and one edge per node,
   never the pairs. The connected components of all edges are the near-duplicate clusters (*classes*).
"""

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from embank.functions.kernels import find_connected_components
from embank.llm.frames import make_row_udf, temp_column_name, sanitize_text
from embank.llm.minhash import (
    Banding,
    jaccard,
    ngram_hashes,
    ngram_set,
    intersection_sizes,
)
from embank.operators.components import connected_components
from embank.operators.ordering import first_per_key, with_group_totals
from embank.operators.sieve import BlockedBloomFilter
from embank.operators.skew import join_salted, join_skewed
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage

_CORE_SAMPLE_SIZE = 31


@dataclasses.dataclass(frozen=True)
class SimilaritySettings:
    """Settings for linking texts whose word ``n``-gram sets have a Jaccard similarity of at least ``threshold``.

    ``recall`` is the probability of finding a pair exactly at the threshold; it is higher for more similar pairs.
    ``block_texts`` and ``block_bytes`` control the amount of work per task and do not affect the result.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    block_texts: int = 512
    block_bytes: int = 4 * 1024 * 1024


def _fingerprint() -> Column:
    """Return a 128-bit hash of the text, or null if it has no words."""
    return when(
        sanitize_text().rlike(r"\S"), unhex(F.left(sha2(sanitize_text(), 256), lit(32)))
    )


def _compute_signatures(docs: DataFrame, n: int, banding: Banding) -> DataFrame:
    def compute_buckets(text: bytes) -> np.ndarray | None:
        ngrams = ngram_hashes(text, n)
        return banding.buckets(ngrams) if len(ngrams) else None

    text = sanitize_text().cast("binary")
    signature = make_row_udf(compute_buckets, "array<bigint>")(text)
    return docs.select(
        "doc_id",
        _fingerprint().alias("fingerprint"),
        length(text).alias("bytes"),
        signature.alias("buckets"),
    )


def _distinct_texts(signatures: DataFrame) -> DataFrame:
    by_text = signatures.filter(isnotnull("fingerprint")).groupBy(
        "fingerprint", "bytes", "buckets"
    )
    text_counts = by_text.agg(
        F.min("doc_id").alias("first_doc_id"), count("*").alias("copies")
    )
    return text_counts.withColumn("node", monotonically_increasing_id())


def _with_text(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each staged node's ``text``. A Bloom filter on its first id and byte length limits the rows shuffled."""
    lookup_keys = nodes.select(xxhash64("first_doc_id", "bytes").alias("clue"))
    keyed_docs = docs.select(
        "text", xxhash64("doc_id", octet_length(sanitize_text())).alias("clue")
    )
    filtered_docs = BlockedBloomFilter(lookup_keys, ["clue"]).passing(keyed_docs)
    texts = filtered_docs.select(
        _fingerprint().alias("fingerprint"),
        sanitize_text().cast("binary").alias("text"),
    )
    return first_per_key(texts, ["fingerprint"], "fingerprint").join(
        nodes, "fingerprint"
    )


def _find_candidates(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share a bucket, each with its ``group``, its ``text`` and only its shared ``buckets``."""
    node_buckets = texts.select("node", explode("buckets").alias("bucket"))
    shared_buckets = stage(node_buckets.groupBy("bucket").count().filter("count > 1"))
    largest_bucket = F.max(struct("count", "bucket")).alias("fullest")
    collisions = join_skewed(
        BlockedBloomFilter(shared_buckets, ["bucket"]).passing(node_buckets),
        shared_buckets,
        ["bucket"],
        "count",
    )
    candidates = stage(
        collisions.groupBy("node").agg(
            largest_bucket, collect_list("bucket").alias("buckets")
        )
    )
    # A near duplicate that misses its group's largest bucket still reaches it via other nodes in its own largest one.
    by_bucket = candidates.select(
        explode("buckets").alias("bucket"), "fullest"
    ).groupBy("bucket")
    bucket_groups = by_bucket.agg(F.max("fullest")["bucket"].alias("group"))
    node_groups = join_salted(
        candidates.select("node", "buckets", "fullest.bucket"),
        bucket_groups,
        ["bucket"],
        "node",
    ).drop("bucket")
    return _with_text(stage(node_groups.join(texts.drop("buckets"), "node")), docs)


def _with_tight_flag(
    candidates: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Flag nodes near their group's core as ``is_tight``. Any core gives correct results, so a small sample suffices."""
    n = similarity.n
    core_threshold = (1 + similarity.threshold) / 2

    def compute_core(sample: pa.Table) -> pa.Table:
        ngrams, counts = np.unique_counts(
            np.concatenate([ngram_set(text, n) for text in sample["text"].to_pylist()])
        )
        return pa.table(
            {
                "group": sample["group"][:1],
                "core": [ngrams[2 * counts > len(sample)].tobytes()],
            }
        )

    def is_near_core(text: bytes | None, core: bytes | None) -> bool:
        return (
            bool(core)
            and jaccard(ngram_set(text, n), np.frombuffer(core, np.uint64))
            > core_threshold
        )

    large_groups = stage(
        candidates.groupBy("group")
        .count()
        .filter(col("count") > similarity.block_texts)
    )
    row_num = row_number().over(Window.partitionBy("group").orderBy("fingerprint"))
    ranked = join_salted(candidates, large_groups, ["group"], "node").select(
        "group", "text", row_num.alias("turn")
    )
    cores = (
        ranked.filter(col("turn") <= _CORE_SAMPLE_SIZE)
        .groupBy("group")
        .applyInArrow(compute_core, "group bigint, core binary")
    )
    with_cores = join_salted(candidates, stage(cores), ["group"], "node", how="left")
    is_tight = make_row_udf(is_near_core, "boolean")(
        when(isnotnull("core"), col("text")), "core"
    )
    return with_cores.select(
        "node", "copies", "bytes", "buckets", "group", is_tight.alias("is_tight")
    )


def _assign_subgroups(members: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    """Split groups by ``is_tight``, adding subgroup totals and a ``party`` key (minimum node and block count)."""
    effective_bytes = greatest(
        lit(similarity.block_bytes // similarity.block_texts), "bytes"
    )
    aggregations = {
        "load": ("sum", effective_bytes),
        "root": ("min", "node"),
        "party_copies": ("sum", "copies"),
    }
    n_blocks = ceil(col("load") / similarity.block_bytes).alias("blocks")
    with_totals = with_group_totals(
        members, ["group", "is_tight"], ["node"], **aggregations
    )
    return with_totals.withColumn("party", struct("root", n_blocks))


def _plan_block_comparisons(members: DataFrame) -> DataFrame:
    """Return ``(node, block, others)``: each node's own block and the blocks it must be compared with."""

    def needs_comparison(subgroup: Column) -> Column:
        return ~col("is_tight") | (subgroup != col("party"))

    def get_block_ids(subgroup: Column) -> Column:
        return transform(
            sequence(lit(0), subgroup["blocks"] - 1),
            lambda i: xxhash64(subgroup["root"], i),
        )

    node_buckets = members.select(
        "node", "party", "is_tight", explode("buckets").alias("bucket")
    )
    bucket_subgroups = node_buckets.groupBy("bucket").agg(
        collect_set("party").alias("met")
    )
    candidate_subgroups = array_distinct(flatten(collect_list("met"))).alias("met")
    node_subgroups = (
        join_salted(node_buckets, bucket_subgroups, ["bucket"], "node")
        .groupBy("node", "party", "is_tight")
        .agg(candidate_subgroups)
    )
    block_id = xxhash64("party.root", pmod(xxhash64("node"), col("party.blocks")))
    other_block_ids = flatten(
        transform(F.filter("met", needs_comparison), get_block_ids)
    )
    return node_subgroups.select(
        "node", block_id.alias("block"), other_block_ids.alias("others")
    )


def _verify(
    tiles: DataFrame, similarity: SimilaritySettings, banding: Banding
) -> DataFrame:
    """Return ``(node, root, n_links)`` for each linked node in each tile; ``root`` is a node in the same component."""
    n, threshold = similarity.n, similarity.threshold

    def verify_tile(
        block_pair: tuple[pa.Scalar, pa.Scalar], tile: pa.Table
    ) -> pa.Table:
        tile = tile.sort_by("node")
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        left, right = (
            np.flatnonzero(tile["block"].to_numpy() == block_id.as_py())
            for block_id in block_pair
        )
        if not (len(left) and len(right)):
            return pa.table(dict.fromkeys(("node", "root", "n_links"), nodes[:0]))
        ngram_sets = [ngram_set(text, n) for text in tile["text"].to_pylist()]
        is_candidate = np.zeros((len(left), len(right)), bool)
        for band in np.array([banding.buckets(ngrams) for ngrams in ngram_sets]).T:
            is_candidate |= band[left, None] == band[right]
        if block_pair[0] == block_pair[1]:
            is_candidate = np.triu(is_candidate, 1)
        sizes = np.array(list(map(len, ngram_sets)))
        intersections = intersection_sizes(ngram_sets, left, right)
        is_similar = (
            intersections / (sizes[left, None] + sizes[right] - intersections)
            >= threshold
        )
        left_idx, right_idx = np.nonzero(is_candidate & is_similar)
        src, dst = left[left_idx], right[right_idx]
        n_links = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
            dst, copies[src], len(nodes)
        )
        links = {
            "node": nodes,
            "root": nodes[find_connected_components(len(nodes), src, dst)],
            "n_links": n_links.astype(np.int64),
        }
        return pa.table(links).filter(n_links > 0)

    # Range partitioning balances row counts, so full tiles get a task each and small ones spread evenly over the rest.
    partitioned = tiles.repartitionByRange("low", "high")
    return partitioned.groupBy("low", "high").applyInArrow(
        verify_tile, "node bigint, root bigint, n_links bigint"
    )


def _find_similar_pairs(
    docs: DataFrame, texts: DataFrame, similarity: SimilaritySettings, banding: Banding
) -> DataFrame:
    candidates = stage(_find_candidates(docs, texts))
    members = stage(
        _assign_subgroups(stage(_with_tight_flag(candidates, similarity)), similarity)
    )
    with_blocks = candidates.join(_plan_block_comparisons(members), "node")
    tiles = with_blocks.select(
        "node", "block", "copies", "text", explode("others").alias("other")
    )
    tile_keys = {"low": least("block", "other"), "high": greatest("block", "other")}
    tight_links = members.filter("is_tight").select(
        "node", "root", col("party_copies") - col("copies")
    )
    return _verify(tiles.withColumns(tile_keys), similarity, banding).union(tight_links)


def _cluster_texts(
    docs: DataFrame, similarity: SimilaritySettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the per-row signatures, the distinct texts with their ``component`` and ``precedence``, and their links.

    The text with the smallest ``precedence`` is its cluster's representative.
    """
    apply_tuning_defaults(docs.sparkSession)
    banding = Banding.for_recall(similarity.threshold, similarity.recall)
    signatures = stage(_compute_signatures(docs, similarity.n, banding))
    texts = stage(_distinct_texts(signatures))
    links = stage(_find_similar_pairs(docs, texts, similarity, banding))
    edges = links.select(
        lit("").alias("tenant"), col("node").alias("a"), col("root").alias("b")
    )
    clustered_texts = texts.join(connected_components(edges), "node", "left").select(
        "node",
        "fingerprint",
        "copies",
        coalesce("component", "node").alias("component"),
        struct(
            isnull("first_doc_id").alias("nameless"), "first_doc_id", "fingerprint"
        ).alias("precedence"),
    )
    return signatures, clustered_texts, links


def jaccard_classes(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates, returning ``(doc_id, class_id, n_links)`` for every row of ``docs(doc_id, text)``.

    ``n_links`` is the number of other rows that the row is linked to, including exact duplicates and repeated rows. A
    cluster is a connected component of the links, and ``class_id`` is its minimum ``doc_id``, or null if all are null.

    Words are split on ASCII whitespace and compared exactly, over the whole text. A text shorter than one n-gram
    links only to texts with the same words. A text that is null or has no words links to nothing. The threshold is
    inclusive. Other columns are ignored, and an empty input returns no rows.
    """
    signatures, texts, links = _cluster_texts(docs, similarity)
    with_link_counts = texts.join(
        links.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    members = stage(
        with_link_counts.withColumn(
            "n_links", zeroifnull("n_links") + col("copies") - 1
        )
    )
    with_representative = stage(
        with_group_totals(
            members, ["component"], ["node"], leader=("min", "precedence")
        ).drop("precedence")
    )
    clusters = with_representative.select(
        "fingerprint", "copies", col("leader.first_doc_id").alias("class_id"), "n_links"
    )
    non_blank_docs = join_skewed(
        signatures, clusters, ["fingerprint"], "copies"
    ).select("doc_id", "class_id", "n_links")
    return non_blank_docs.union(
        signatures.filter(isnull("fingerprint")).select("doc_id", "doc_id", lit(0))
    )


def _find_duplicates_to_drop(signatures: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(row, leads)`` for each (id, fingerprint) key that has rows to drop.

    ``leads`` marks a cluster representative, which keeps one row. Other keys keep none.
    """
    representatives = texts.groupBy("component").agg(
        F.min("precedence").alias("leader")
    )
    doc_keys = signatures.filter(isnotnull("fingerprint")).select(
        "doc_id", "fingerprint", lit(False).alias("is_mark")
    )
    flagged_keys = doc_keys.union(
        representatives.select("leader.first_doc_id", "leader.fingerprint", lit(True))
    )
    aggregations = bool_or("is_mark").alias("leads"), count_if(~col("is_mark")).alias(
        "repeats"
    )
    duplicates = (
        flagged_keys.groupBy("doc_id", "fingerprint")
        .agg(*aggregations)
        .filter("NOT leads OR repeats > 1")
    )
    return duplicates.select(struct("doc_id", "fingerprint").alias("row"), "leads")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per :func:`jaccard_classes` cluster: the one with the minimum ``doc_id``, nulls last.

    Rows with no words are never duplicates and are all kept. Rows to drop are identified by id and fingerprint. Only
    rows whose id passes a Bloom filter are joined against those keys; the rest are not shuffled.
    """
    signatures, texts, _ = _cluster_texts(docs, similarity)
    duplicate_key = temp_column_name()
    doc_key = temp_column_name()
    duplicates = stage(_find_duplicates_to_drop(signatures, texts)).withColumnRenamed(
        "row", duplicate_key
    )
    bloom_filter = BlockedBloomFilter(
        duplicates.select(col(duplicate_key)["doc_id"].alias("doc_id")), ["doc_id"]
    )
    keyed_docs = bloom_filter.passing(docs).withColumn(
        doc_key, struct("doc_id", _fingerprint().alias("fingerprint"))
    )
    deduplicated = keyed_docs.join(
        duplicates.select(duplicate_key),
        col(doc_key) == col(duplicate_key),
        "left_anti",
    )
    repeated_representatives = duplicates.filter("leads").select(duplicate_key)
    if not repeated_representatives.isEmpty():
        repeated_docs = keyed_docs.join(
            repeated_representatives, col(doc_key) == col(duplicate_key), "left_semi"
        )
        deduplicated = deduplicated.union(
            first_per_key(repeated_docs, [doc_key], doc_key)
        )
    return deduplicated.drop(doc_key).union(bloom_filter.stopped(docs))
