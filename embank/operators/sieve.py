"""Semi and anti joins that use a Bloom filter to shuffle only candidate rows, for key sets of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from embank.functions.binding import unique_column_name
from embank.sources.scratch import stage

MAX_WORDS = 2**19


def _word_index_and_mask(key: Sequence[Column | str]) -> tuple[Column, Column]:
    key_hash = xxhash64(*key)
    one = lit(1).cast("bigint")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    )
    first_bit, second_bit, third_bit = (
        call_function("shiftleft", one, position) for position in bit_positions
    )
    return pmod(key_hash, lit(MAX_WORDS)), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )


class BlockedBloomFilter:
    """A blocked Bloom filter over the ``key`` columns of a staged DataFrame, stored as a table of 64-bit words.

    A regular join shuffles all rows once the key set is too large to broadcast. The filter has at most
    :data:`MAX_WORDS` rows, so it can always be broadcast. The false positive rate rises beyond a few million keys,
    but there are no false negatives. Key columns must have the same types on both sides.
    """

    def __init__(self, build_df: DataFrame, key: Sequence[str]):
        self._key = list(key)
        self._sought = build_df.select(*key)
        word_index, mask = _word_index_and_mask(key)
        self._words = stage(
            build_df.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass the filter, including false positives, without a shuffle."""
        return self._sift(df, "left_semi")

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the rows that :meth:`passing` excludes, without a shuffle."""
        return self._sift(df, "left_anti")

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the exact result of a semi join on the key."""
        return self.passing(df).join(self._sought, self._key, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the exact result of an anti join on the key. ``df`` is read twice."""
        return (
            self.passing(df)
            .join(self._sought, self._key, "left_anti")
            .unionByName(self.stopped(df))
        )

    def _sift(self, df: DataFrame, how: str) -> DataFrame:
        index_col, bits_col = (
            unique_column_name(base_name, df) for base_name in ("word", "bits")
        )
        word_index, mask = _word_index_and_mask(self._key)
        may_match = (col(index_col) == word_index) & (
            col(bits_col).bitwiseAND(mask) == mask
        )
        return df.join(broadcast(self._words.toDF(index_col, bits_col)), may_match, how)
