"""Information-theoretic sanitisation of personal data (based on Sánchez and Batet, "C-sanitized", 2016).

Masking an e-mail address is not enough if the surname next to it remains. The protected *entities* are the direct
identifiers from :mod:`~embank.llm.identifiers`. An entity ``c`` has information content ``IC(c) = -log p(c)``, of
which a term ``t`` discloses ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))``. Probabilities are fractions of all documents.
"""

import dataclasses
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_set,
    concat,
    count,
    explode,
    inline_outer,
    isnotnull,
    least,
    lit,
    log,
    monotonically_increasing_id,
    size,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from embank.llm.frames import (
    document_key,
    join_lookup,
    make_row_udf,
    temp_column_name,
    sanitize_text,
    with_result_columns,
)
from embank.llm.identifiers import (
    IDENTIFIER_PREFILTER_PATTERN,
    normalize_identifier,
    find_identifiers,
)
from embank.llm.spans import SPANS_TYPE, Span, build_mask_edits, apply_edits
from embank.operators.skew import join_grid, join_skewed
from embank.session import apply_tuning_defaults
from embank.sources.scratch import stage

REMOVED = "[REMOVED]"

_TERM = re.compile(r"\w+")
_MAX_COUNTED_TERMS = 500_000


@dataclasses.dataclass(frozen=True)
class SanitisationPolicy:
    """Settings for detecting and generalising risky terms.

    A term is risky if it discloses more than the fraction ``max_disclosure`` of an entity's information content and
    co-occurs with it in at least ``min_documents`` documents. Co-occurrence is per document, regardless of distance.
    A term is generalised to its entry in ``taxonomy``, which maps lowercase terms to broader ones, falling back to
    its first ``stem_length`` characters.
    """

    max_disclosure: float = 0.9
    min_documents: int = 1
    stem_length: int = 3
    taxonomy: Mapping[str, str] = dataclasses.field(default_factory=dict)

    def generalisations(self, terms: set[str]) -> list[str]:
        """Return the generalisations of ``terms``: taxonomy entries first, then stems."""
        hypernyms = [self.taxonomy[term] for term in self.taxonomy.keys() & terms]
        return hypernyms + [
            f"{stem}*"
            for stem in {
                term[: self.stem_length] for term in terms if term[self.stem_length :]
            }
        ]

    def with_generalisations(self, terms: set[str]) -> set[str]:
        """Return ``terms`` plus their generalisations, which must also be counted and checked for disclosure."""
        return terms.union(self.generalisations(terms))


def _find_unmasked_terms(text: str, identifiers: list[Span]) -> list[re.Match]:
    """Return the term matches outside all identifier spans."""
    terms, pos = [], 0
    for span in sorted(identifiers, key=lambda span: span.start):
        terms += _TERM.finditer(text, pos, max(pos, span.start))
        pos = max(pos, span.end)
    return [*terms, *_TERM.finditer(text, pos)]


def _distinct_terms(text: str, policy: SanitisationPolicy) -> set[str]:
    return policy.with_generalisations(set(map(str.lower, _TERM.findall(text))))


def _find_entity_documents(
    candidate_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(key, entities, terms, fragments, row)`` for each document with an entity. ``row`` is a unique id.

    Fragments are extra terms that only appear after masking, e.g. when a name is concatenated with a number.
    """

    def extract_entities_and_terms(
        text: str,
    ) -> list[tuple[list[str], list[str], list[str]]]:
        identifiers = find_identifiers(text)
        if not identifiers:
            return []
        terms = _distinct_terms(text, policy)
        unmasked = policy.with_generalisations(
            {term[0].lower() for term in _find_unmasked_terms(text, identifiers)}
        )
        return [
            (
                list({normalize_identifier(text, span) for span in identifiers}),
                list(terms),
                list(unmasked - terms),
            )
        ]

    extract_udf = make_row_udf(
        extract_entities_and_terms,
        "array<struct<entities: array<string>, terms: array<string>, fragments: array<string>>>",
    )
    extracted = candidate_docs.select(
        document_key().alias("key"), inline_outer(extract_udf(sanitize_text()))
    )
    return extracted.filter(isnotnull("entities")).withColumn(
        "row", monotonically_increasing_id()
    )


def _select_entities_to_score(entity_docs: DataFrame) -> DataFrame:
    """Return ``(entity_hash, row, n_entity, fullest_row)`` for the entities to score in each document.

    Entities that occur in exactly the same documents (e.g. in a long address list) have identical scores, so only one
    representative is kept. ``fullest_row`` identifies which of those documents has the most entity-term pairs.
    """
    n_pairs = (size("entities").cast("bigint") * size("terms")).alias("n_pairs")
    entity_hash = explode(transform("entities", lambda entity: xxhash64(entity))).alias(
        "entity_hash"
    )
    occurrences = entity_docs.select("row", "entities", n_pairs).select(
        "row", "n_pairs", entity_hash
    )
    stats = occurrences.groupBy("entity_hash").agg(
        count("*").alias("n_entity"),
        bit_xor(xxhash64("row")).alias("rows"),
        F.max(struct("n_pairs", "row"))["row"].alias("fullest_row"),
    )
    representatives = stats.groupBy("n_entity", "rows", "fullest_row").agg(
        F.min("entity_hash").alias("entity_hash")
    )
    return join_skewed(
        occurrences.drop("n_pairs"),
        stage(representatives.drop("rows")),
        ["entity_hash"],
        "n_entity",
    )


def _count_document_frequencies(
    docs: DataFrame, entity_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each term's document frequency as ``(term_hash, n_term)``, aggregating map-side before the shuffle."""

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def flush() -> pa.RecordBatch:
            columns = {
                "name": pa.array(list(counts), pa.string()),
                "n": pa.array(list(counts.values()), pa.int64()),
            }
            counts.clear()
            return pa.record_batch(columns)

        for batch in batches:
            for text in batch["text"].to_pylist():
                counts.update(_distinct_terms(text, policy))
            if len(counts) > _MAX_COUNTED_TERMS:
                yield flush()
        yield flush()

    partial_counts = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_terms, "name string, n bigint"
    )
    with_fragments = partial_counts.union(
        entity_docs.select(explode("fragments"), lit(1))
    )
    return with_fragments.groupBy(xxhash64("name").alias("term_hash")).agg(
        F.sum("n").alias("n_term")
    )


def _find_risky_cooccurrences(
    terms: DataFrame, entities: DataFrame, is_risky: Callable[..., Column]
) -> DataFrame:
    """Return ``(row, term)`` for terms that disclose an entity by co-occurring with it in two or more documents.

    Such a pair must also occur outside the entity's largest document (``fullest_row``). Pairs are therefore generated
    only from the other documents and then looked up in that one, avoiding a cross join of a long list of names and
    addresses with itself.
    """
    pair_keys = ["entity_hash", "term_hash"]
    terms = terms.filter("n_term > 1").drop("rarest")
    pairs = join_grid(terms, entities.filter("row != fullest_row"), ["row"])
    # Co-occurrence is bounded by the lower document frequency. Prune pairs that are safe even at that bound.
    candidates = stage(pairs.filter(is_risky(least("n_entity", "n_term"), "n_entity")))
    pair_counts = candidates.groupBy(
        *pair_keys, "n_entity", "n_term", "term", col("fullest_row").alias("row")
    ).count()
    joined = pair_counts.join(
        terms.select("row", "term_hash", lit(1).alias("found")),
        ["row", "term_hash"],
        "left",
    )
    risky_pairs = stage(
        joined.filter(is_risky(col("count") + zeroifnull("found"), "n_entity"))
    )
    other_doc_matches = join_skewed(
        candidates, risky_pairs.select(*pair_keys, "count"), pair_keys, "count"
    )
    return other_doc_matches.select("row", "term").union(
        risky_pairs.filter("found = 1").select("row", "term")
    )


def _find_risky_terms(
    docs: DataFrame, candidate_docs: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return ``(key, terms)``: each document's terms and generalisations that disclose one of its entities."""
    n_documents = docs.count()

    def is_risky(n_cooccurrences: Column, entity_count_col: str) -> Column:
        information_content = log(n_documents / col(entity_count_col))
        pmi = information_content + log(n_cooccurrences / col("n_term"))
        return (n_cooccurrences >= policy.min_documents) & (
            pmi > policy.max_disclosure * information_content
        )

    entity_docs = stage(_find_entity_documents(candidate_docs, policy))
    entities = stage(_select_entities_to_score(entity_docs))
    # Force a sort-merge join: Spark sizes the exploded terms from their staged arrays and would broadcast them.
    doc_freqs = stage(_count_document_frequencies(docs, entity_docs, policy)).hint(
        "merge"
    )
    bounds = entities.groupBy("row").agg(
        F.min("n_entity").alias("rarest"), F.max("n_entity").alias("commonest")
    )
    term = explode(concat("terms", "fragments")).alias("term")
    terms = (
        entity_docs.join(bounds, "row")
        .select(*bounds.columns, term)
        .withColumn("term_hash", xxhash64("term"))
    )
    # A term that is safe even at full co-occurrence with the document's most frequent entity is safe for all of them.
    terms = join_skewed(terms, doc_freqs, ["term_hash"], "n_term").filter(
        is_risky(col("commonest"), "commonest")
    )
    terms = stage(terms.drop("commonest"))
    # If a single co-occurrence discloses any entity in the document, it discloses the rarest, so check only that one.
    single_doc_terms = terms.filter(is_risky(lit(1), "rarest")).select("row", "term")
    risky = single_doc_terms.union(_find_risky_cooccurrences(terms, entities, is_risky))
    return (
        risky.join(entity_docs.select("row", "key"), "row")
        .groupBy("key")
        .agg(collect_set("term").alias("terms"))
    )


def _sanitise_text(
    text: str, risky_terms: set[str], policy: SanitisationPolicy
) -> tuple[list[Span], str]:
    spans = find_identifiers(text)
    edits = build_mask_edits(spans)
    for match in _find_unmasked_terms(text, spans) if risky_terms else ():
        if (term := match[0].lower()) in risky_terms:
            safe_forms = (
                form
                for form in policy.generalisations({term})
                if form not in risky_terms
            )
            spans.append(Span("term", *match.span()))
            edits.append((*match.span(), next(safe_forms, REMOVED)))
    return spans, apply_edits(text, edits)


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``spans`` and ``sanitised`` to ``docs(doc_id, text, ...)``, overwriting existing columns with those names.

    All identifiers are masked. A term that discloses an entity in its document is replaced throughout that document
    with its first safe generalisation, or removed if there is none. ``spans`` lists the identifiers by kind, followed
    by these terms with kind ``term``. Disclosure exactly at the threshold is allowed. An entity that occurs in only one
    of ``N`` documents is disclosed by every term in that document with a document frequency below
    ``N ** (1 - max_disclosure)``, whether it is a name or just a rare word.

    Returns one row per input row regardless of id, and duplicate rows count as separate documents. Texts are processed
    in full. Text without identifiers, including null or empty text, is returned unchanged with no spans. Only texts
    that may contain an identifier are shuffled. Empty input produces empty output.
    """
    apply_tuning_defaults(docs.sparkSession)
    is_candidate = sanitize_text().rlike(IDENTIFIER_PREFILTER_PATTERN)
    candidate_docs = docs.filter(is_candidate)
    risky_col = temp_column_name()
    joined = join_lookup(
        candidate_docs,
        document_key(),
        stage(_find_risky_terms(docs, candidate_docs, policy)),
        risky_col,
    )
    sanitise_udf = make_row_udf(
        lambda text, terms: _sanitise_text(text, set(terms or ()), policy),
        f"struct<spans: {SPANS_TYPE}, sanitised: string>",
    )
    passthrough_columns = {
        "spans": array().cast(SPANS_TYPE),
        "sanitised": col("text").cast("string"),
    }
    sanitised_docs = with_result_columns(
        joined, sanitise_udf(sanitize_text(), risky_col)
    ).drop(risky_col)
    return sanitised_docs.union(
        docs.filter(~is_candidate).withColumns(passthrough_columns)
    )
