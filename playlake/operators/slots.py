"""A Bloom-style filter that finds the rows of a large table whose key appears in another table, without a shuffle.

Keys are hashed into a fixed number of slots (hash buckets), so the bitmap can be broadcast at any key cardinality.
There are no false negatives, but hash collisions can cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playlake.workspace import materialize

SLOT = "slot"

_WORD_BITS = 64
_WORDS = 2**20


def hash_slot(column: str) -> Column:
    """Return the hash slot of the column's value."""
    return F.pmod(F.xxhash64(column), F.lit(_WORDS * _WORD_BITS)).cast("int")


class SlotBitmap:
    """A bitmap of the values in a DataFrame's `slot` column."""

    def __init__(self, rows: DataFrame):
        word_index, bit_mask = _word_and_bit(F.col(SLOT))
        self._words = materialize(
            rows.groupBy(word_index.alias("_word")).agg(
                F.bit_or(bit_mask).alias("_bits")
            )
        )

    def flag(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Add a boolean column `name` indicating whether the hash slot of `column` is set in the bitmap."""
        word_index, bit_mask = _word_and_bit(hash_slot(column))
        joined = rows.join(
            F.broadcast(self._words), word_index == F.col("_word"), "left"
        )
        return joined.withColumn(
            name, F.zeroifnull("_bits").bitwiseAND(bit_mask) != 0
        ).drop("_word", "_bits")


def _word_and_bit(slot: Column) -> tuple[Column, Column]:
    return F.floor(slot / _WORD_BITS), F.call_function(
        "shiftleft", F.lit(1).cast("long"), slot % _WORD_BITS
    )
