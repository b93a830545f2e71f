"""Queries that run each corpus operator with production settings on a full table in a Parquet data directory.

When an operator's output is as large as its input, the query returns counts and digests instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from embank.llm import byte_bpe, credentials, identifiers, word_table
from embank.llm.collocations import find_collocations
from embank.llm.jaccard_join import jaccard_classes
from embank.llm.language_id import fit_language_model, identify_languages
from embank.llm.lexical_search import build_sketch_index, search
from embank.llm.main_text import extract_main_text
from embank.llm.mixing import Mix, SourceMixer
from embank.llm.neighbours import build_index, find_nearest_neighbours
from embank.llm.quality import apply_quality_rules, learn_quality_rules
from embank.llm.sanitising import sanitise
from embank.llm.token_files import read_token_files, write_token_files
from embank.llm.tokenizing import load_tokenizer, tokenize
from embank.operators.ordering import number_rows
from embank.session import apply_tuning_defaults
from embank.sources.scratch import scratch_folder
from embank.sources.tables import table_path

END_OF_DOCUMENT_ID = 0
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5
MIX_MAX_EPOCHS = 2
HOLDOUT_MODULUS = 5
QUERY_ID_STEP = 50
COLLOCATIONS_PER_LANGUAGE = 2000


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings``, ``pages`` or ``benchmark`` table."""
    return apply_tuning_defaults(spark).read.parquet(table_path(data_dir, name))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write entropy-coded token files, read them back, and return each document's offset, length and checksum."""
    tokenizer = load_tokenizer()
    output_dir = scratch_folder(spark, "tokens")
    encoded = tokenize(read_corpus_table(spark, data_dir, "documents"), tokenizer)
    write_token_files(
        encoded, output_dir, tokenizer.get_vocab_size(), END_OF_DOCUMENT_ID
    )
    stored = read_token_files(spark, output_dir, as_bytes=True)
    n_tokens = (length("ids") / 4).cast("bigint").alias("n_tokens")
    return stored.select("doc_id", "start", n_tokens, crc32("ids").alias("ids_crc32"))


def compute_bpe_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode each text, returning ``(doc_id, n_tokens, ids_sha256, decoded_sha256, ids)``."""
    tokenizer = load_tokenizer()
    return word_table.decode(
        word_table.encode(docs.select("doc_id", "text"), tokenizer), tokenizer
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "ids",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents using a lookup table of distinct words, decode them, and return digests of both."""
    return compute_bpe_digests(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def build_training_mix(docs: DataFrame) -> Mix:
    """Build a mix with a budget of 1.5x the corpus, round-robin source weights of 5, 2, 1, and at most two epochs."""
    mixer = SourceMixer(docs)
    numbered = number_rows(mixer.sizes, [], [asc_nulls_last("source")], "number")
    weight = lit(list(SOURCE_WEIGHTS))[(col("number") - 1) % len(SOURCE_WEIGHTS)]
    corpus_size = mixer.sizes.agg(F.sum("source_size")).first()[0] or 0
    return mixer.mix(
        numbered.withColumn("weight", weight),
        MIX_BUDGET_SHARE * corpus_size,
        MIX_MAX_EPOCHS,
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    return build_training_mix(read_corpus_table(spark, data_dir, "documents")).report()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out 20% of them from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS).eqNullSafe(0)
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count, at Jaccard similarity 0.8 on 5-word shingles."""
    return jaccard_classes(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest neighbours of each one whose id is a multiple of 50."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter(col("vec_id") % QUERY_ID_STEP == 0)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document passes the fixed and learned quality rules, with the rejection reason if not."""
    docs = read_corpus_table(spark, data_dir, "documents")
    evaluated = apply_quality_rules(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return evaluated.select("doc_id", *count_columns, "base_failed", "kept", "reason")


def _format_spans(spans: Column) -> Column:
    return concat_ws(
        ",",
        transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        ),
    )


def _summarize_spans(docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return span counts per pattern-based kind, a digest of those spans, and all spans formatted as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(_format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of personal identifiers (PII) in each document, and of terms that could disclose them."""
    return _summarize_spans(
        sanitise(read_corpus_table(spark, data_dir, "documents")), identifiers.KINDS
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of secrets in each document, and of the other parts of the same credentials."""
    scanned_docs = credentials.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_spans(scanned_docs, credentials.STRONG_KINDS)


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent phrases per language, ranked by association strength."""
    ranked = find_collocations(read_corpus_table(spark, data_dir, "documents"))
    return ranked.filter(col("rank") <= COLLOCATIONS_PER_LANGUAGE)


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents per benchmark item, as candidates for test set contamination."""
    index = build_sketch_index(read_corpus_table(spark, data_dir, "documents"))
    return search(index, read_corpus_table(spark, data_dir, "benchmark"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents using a byte-level BPE rank file, decode them, and return digests of both."""
    bpe = byte_bpe.ByteBpe.load()
    return byte_bpe.decode(
        byte_bpe.encode(read_corpus_table(spark, data_dir, "documents"), bpe), bpe
    ).select(
        "doc_id",
        (length("packed_ids") / 4).cast("bigint").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )
