"""Store-week assortments encoded as bitsets, with one bit position (``slot``) per item.

Each bitset is stored as one row per ``block``, so row size is independent of assortment size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, bit_or, col, expr, posexplode

from tillmark.columns import STORE_WEEK_KEYS

WORDS = tuple(f"word_{index}" for index in range(8))

_WORD_BITS = 64
_BLOCK_BITS = _WORD_BITS * len(WORDS)


def build_store_week_bitsets(
    indexed_items: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Build the non-empty bitset blocks per store-week, with ``also`` as extra grouping columns."""
    bits = indexed_items.selectExpr(
        *STORE_WEEK_KEYS,
        *also,
        f"slot DIV {_BLOCK_BITS} AS block",
        f"slot % {_BLOCK_BITS} DIV {_WORD_BITS} AS word",
        f"shiftleft(1L, slot % {_WORD_BITS}) AS bit",
    )
    word_exprs = [
        f"bit_or(IF(word = {i}, bit, 0L)) AS {word}" for i, word in enumerate(WORDS)
    ]
    return bits.groupBy(*STORE_WEEK_KEYS, *also, "block").agg(*map(expr, word_exprs))


def union_bitsets(bitsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Merge the bitsets in each group with a bitwise OR."""
    return bitsets.groupBy(*by, "block").agg(
        *(bit_or(word).alias(word) for word in WORDS)
    )


def count_bits_by_position(bitsets: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count the bitsets with each ``slot`` set, per group, as ``tot_hhs``. Zero counts are omitted."""
    bit_sums = ", ".join(
        f"sum(shiftright(bits, {bit}) & 1)" for bit in range(_WORD_BITS)
    )
    bit_position = col("block") * _BLOCK_BITS + col("word") * _WORD_BITS + col("bit")
    return (
        bitsets.select(*by, "block", posexplode(array(*WORDS)).alias("word", "bits"))
        .filter(col("bits") != 0)
        .groupBy(*by, "block", "word")
        .agg(expr(f"array({bit_sums})").alias("counts"))
        .select("*", posexplode("counts").alias("bit", "tot_hhs"))
        .select(*by, bit_position.alias("slot"), "tot_hhs")
        .filter(col("tot_hhs") > 0)
    )
