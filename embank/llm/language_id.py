"""Language identification by logistic regression on the TF-IDF of hashed character n-grams."""

import dataclasses
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from embank.functions.binding import typed_literal
from embank.llm.buffers import as_lists
from embank.llm.frames import make_row_udf, sanitize_text, with_result_columns
from embank.llm.ftrl import Ftrl, SparseVector, fit_temperature, log_softmax
from embank.session import apply_tuning_defaults

UNDETERMINED_LANGUAGE = "und"
MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 18
MAX_TRAINING_ROWS = 4_000
MAX_LANGUAGES = 500
MIN_SCORE = 0.65

_CALIBRATION_SPLIT_MODULUS = 5
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_MODEL_SCHEMA = "languages array<string>, features array<bigint>, weights array<float>, temperature double"


def ngram_counts(text: str) -> SparseVector:
    """Return the hashed character n-grams of the whole lowercased text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    hashes = [code_points * _GOLDEN_RATIO]
    for length in range(1, MAX_NGRAM_LENGTH):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ prefix_hashes >> 15 ^ code_points[length:]) * _GOLDEN_RATIO
        )
    return np.unique(np.concatenate(hashes) >> 32 - FEATURE_BITS, return_counts=True)


def _tf_idf(features: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    values = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return values / np.linalg.norm(values)


@dataclasses.dataclass(frozen=True)
class LanguageModel:
    """A fitted classifier. ``rows`` maps each feature to its row of ``weights``; unused features share a zero row."""

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def of_used_features(
        cls,
        languages: Iterable[str],
        idf: np.ndarray,
        features: np.ndarray,
        weights: np.ndarray,
    ) -> "LanguageModel":
        """Build an uncalibrated model from one row of ``weights`` per entry in ``features``."""
        feature_to_row = np.zeros(len(idf), np.int32)
        feature_to_row[features] = 1 + np.arange(len(features))
        return cls(
            tuple(languages), idf, feature_to_row, np.pad(weights, ((1, 0), (0, 0)))
        )

    def logits(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return the uncalibrated logit for each language."""
        return (
            _tf_idf(features, counts, self.idf)
            @ self.weights.take(self.rows.take(features), 0)
        ).astype(float)

    def predict(self, text: str) -> tuple[str, float]:
        """Return the most likely language of a text and its calibrated probability."""
        if not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED_LANGUAGE, 0.0
        probabilities = np.exp(
            log_softmax(self.logits(*ngram_counts(text)) / self.temperature)
        )
        return self.languages[probabilities.argmax()], float(probabilities.max())


def _inverse_document_frequencies(labelled: DataFrame, n_documents: int) -> np.ndarray:
    """Compute IDF over all documents. Each task emits one partial count per feature, regardless of its input size."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << FEATURE_BITS, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[ngram_counts(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "feature bigint, n bigint"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(1 << FEATURE_BITS)
    counts[totals["feature"].to_numpy()] = totals["n"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + counts))).astype(np.float32)


def _training_sample(
    labelled: DataFrame, n_texts: dict[str, int], max_rows: int
) -> DataFrame:
    """Return a stratified sample ``(text, lang, turn)`` that splits ``max_rows`` equally between languages.

    Each language contributes its distinct texts with the smallest hashes, ranked by ``turn``. ``n_texts`` holds the
    distinct text count per language, which is used to prefilter by hash to about twice the quota before the shuffle.
    """
    quota = max_rows // len(n_texts)
    fractions = typed_literal(
        {lang: (2 * quota + 64) / n for lang, n in n_texts.items()},
        "map<string,double>",
    )
    sample_key = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    row_num = row_number().over(Window.partitionBy("lang").orderBy(sample_key))
    return (
        labelled.filter(sample_key < fractions[col("lang")])
        .distinct()
        .withColumn("turn", row_num)
        .filter(col("turn") <= quota)
    )


def _fit(sample: DataFrame, idf: np.ndarray, optimizer: Ftrl) -> LanguageModel:
    """Fit and calibrate the model in a single task, which returns only the nonzero weights to the driver."""

    def fit_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        counts_by_key = {
            (row["lang"], row["turn"]): ngram_counts(row["text"]) for row in rows
        }
        examples, (label_names, row_nums) = [
            counts_by_key[key] for key in sorted(counts_by_key)
        ], zip(*sorted(counts_by_key))
        languages, labels = np.unique_inverse(np.array(label_names, object))
        is_holdout = np.array(row_nums) % _CALIBRATION_SPLIT_MODULUS == 0
        train_examples = [
            (examples[i][0], _tf_idf(*examples[i], idf))
            for i in np.flatnonzero(~is_holdout)
        ]
        weights = optimizer.fit(
            train_examples, labels[~is_holdout], len(idf), len(languages)
        )
        used_features = np.flatnonzero(weights.any(axis=1))
        model = LanguageModel.of_used_features(
            languages, idf, used_features, weights[used_features]
        )
        logits = np.array(
            [model.logits(*examples[i]) for i in np.flatnonzero(is_holdout)]
        )
        arrays = {
            "languages": languages,
            "features": used_features,
            "weights": weights[used_features].ravel(),
        }
        fields = {
            name: as_lists(values, [0, len(values)]) for name, values in arrays.items()
        }
        yield pa.record_batch(
            fields | {"temperature": [fit_temperature(logits, labels[is_holdout])]}
        )

    *arrays, temperature = (
        column[0]
        for column in sample.repartition(1)
        .mapInArrow(fit_partition, _MODEL_SCHEMA)
        .toArrow()
        .columns
    )
    languages, features, weights = (
        values.values.to_numpy(zero_copy_only=False) for values in arrays
    )
    model = LanguageModel.of_used_features(
        languages, idf, features, weights.reshape(len(features), len(languages))
    )
    return dataclasses.replace(model, temperature=temperature.as_py())


def fit_language_model(
    docs: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    optimizer: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a language classifier on ``docs(text, lang)``, ignoring rows with a null language or no letters.

    Document frequencies cover all remaining rows. The weights are fitted on a sample of at most ``max_training_rows``
    whole texts, of which a fifth is held out to fit the temperature. The sample includes every language and is not
    affected by duplicate texts. An empty input yields a model with no languages. Raises ``ValueError`` if the number
    of languages exceeds ``max_training_rows`` or :data:`MAX_LANGUAGES`.
    """
    apply_tuning_defaults(docs.sparkSession)
    valid_docs = docs.filter(isnotnull("lang") & _has_letter())
    max_languages = min(MAX_LANGUAGES, max_training_rows)
    labelled = valid_docs.select(
        sanitize_text().alias("text"), col("lang").cast("string")
    )
    counts_df = labelled.groupBy("lang").agg(
        count("*"), count_distinct(xxhash64("text"))
    )
    lang_counts = counts_df.orderBy("lang").take(max_languages + 1)
    if len(lang_counts) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages")
    idf = _inverse_document_frequencies(
        labelled, sum(n_rows for _, n_rows, _ in lang_counts)
    )
    if not lang_counts:
        return LanguageModel.of_used_features(
            [], idf, np.empty(0, int), np.empty((0, 0))
        )
    return _fit(
        _training_sample(
            labelled, {lang: n for lang, _, n in lang_counts}, max_training_rows
        ),
        idf,
        optimizer,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, computed from the full ``text`` alone and without a shuffle.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model had no training
    data. Ties go to the language that sorts first. All rows are preserved, an empty input stays empty, and existing
    columns with these names are replaced.
    """
    return with_result_columns(docs, _predict_language(model))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the unchanged rows whose predicted language has a probability above ``min_score``.

    A model with no training data cannot rule out any language, so it keeps every text that contains a letter.
    """
    return docs.filter(
        _predict_language(model)["score"] > min_score
        if model.languages
        else _has_letter()
    )


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    return make_row_udf(model.predict, "struct<lang_pred: string, score: double>")(
        sanitize_text()
    )
