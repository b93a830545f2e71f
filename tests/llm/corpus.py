"""Small synthetic corpora, plus edge-case rows and columns that every operator must handle."""

import random

from pyspark.sql.functions import lit

from tests.frames import frame

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Names that collide with the operators' output or intermediate columns, plus one that needs quoting.
CLASHING_COLUMNS = (
    "ids decoded word count key position row size start epoch target draw queue packed score lang_pred fingerprint "
    "node block copies class_id spans sanitised terms kind scope host paths pages n_words kept counts quality "
    "dimensions shard rank query_id _key _rank _row _salt _slice a.b"
).split()


def generate_text(
    seed, n_words, syllables=("ka", "lo", "mi", "ne", "su", "ta", "ri", "vo")
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n "),
    (None, "a text without an id"),
    (None, None),
    (904, "a row that is repeated"),
    (904, "a row that is repeated"),
    (905, "one id"),
    (905, "with two texts"),
    (906, generate_text("long", 60_000)),
    (-907, "naïve 東京 🙂 \x00 é"),
]


def documents(spark, rows, schema="doc_id bigint, text string"):
    return frame(spark, schema, rows)


def with_clashing_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_other_columns_preserved(result_df, *replaced_columns):
    preserved = [name for name in CLASHING_COLUMNS if name not in replaced_columns]
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert result_df.select(
        *(f"`{name}`" for name in preserved)
    ).distinct().collect() == [("mine",) * len(preserved)]
