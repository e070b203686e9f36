"""Chi-square scores for brand pairs.

Two brands are substitutes if more households than expected buy both, but never in the same basket.
They are complements if more households than expected buy both in the same basket.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, when

from tillmark.columns import BRAND, BRAND_PAIR_KEYS, SLICE_KEYS
from tillmark.functions.numeric import round_for_comparison, zero_if_null, safe_divide
from tillmark.operators.core.ordering import top_n_per_group
from tillmark.operators.purchases.calendar import find_empty_slices, filter_to_grid
from tillmark.operators.substitution.counts import (
    symmetrize_pairs,
    count_pairs_and_buyers,
)

PAIR_KEY = (*SLICE_KEYS, *BRAND_PAIR_KEYS)
SCORE_MEASURES = (
    *("hshd_xy", "hshd_cat", "hshd_same", "hshd_x", "hshd_y", "hshd_diff"),
    *("e_xy", "e_diff", "e_same", "partial"),
    *("chi_sq", "comp_chi_sq", "chi_sq_tot", "comp_chi_sq_tot"),
    *("chi_sq_pct", "chi_dist", "comp_chi_sq_pct", "comp_chi_dist"),
)

# Differences between observed and expected counts below this tolerance are rounding error.
_COUNT_TOLERANCE = 1e-9
_STRENGTH_DECIMALS = 6


def compute_pair_expectations(purchases: DataFrame, min_xy: int = 1) -> DataFrame:
    """Compute observed and expected household counts for each ordered brand pair.

    Only pairs with at least ``min_xy`` shared buyers are included. ``e_xy`` is the expected count
    under independence. It is split into ``e_diff`` and ``e_same`` by the slice's mean
    separate-basket and same-basket rates. ``partial`` is the ratio of the observed to the expected
    separate-basket count.
    """
    pairs, buyers = count_pairs_and_buyers(purchases)
    pairs = pairs.filter(col("hshd_xy") >= min_xy)
    pairs = pairs.withColumn("hshd_diff", col("hshd_xy") - col("hshd_same"))
    rates = pairs.groupBy(*SLICE_KEYS).agg(
        avg(safe_divide("hshd_diff", "hshd_xy")).alias("diff_rate"),
        avg(safe_divide("hshd_same", "hshd_xy")).alias("same_rate"),
    )
    x_buyers = buyers.withColumnsRenamed({BRAND: "brand_x", "hshd_n": "hshd_x"})
    y_buyers = buyers.withColumnsRenamed({BRAND: "brand_y", "hshd_n": "hshd_y"}).drop(
        "hshd_cat"
    )
    pairs = pairs.join(x_buyers, [*SLICE_KEYS, "brand_x"]).join(
        y_buyers, [*SLICE_KEYS, "brand_y"]
    )
    e_xy = col("hshd_x").cast("double") * col("hshd_y") / col("hshd_cat")
    e_diff = e_xy * col("diff_rate")
    expected = pairs.join(rates, list(SLICE_KEYS)).select(
        *PAIR_KEY,
        *("hshd_x", "hshd_y", "hshd_cat", "hshd_xy", "hshd_same", "hshd_diff"),
        e_xy.alias("e_xy"),
        e_diff.alias("e_diff"),
        (e_xy * col("same_rate")).alias("e_same"),
        safe_divide("hshd_diff", e_diff).alias("partial"),
    )
    return symmetrize_pairs(expected)


def compute_substitution_chi_square(pairs: DataFrame, min_xy: int = 1) -> DataFrame:
    """Filter to substitute pairs and add ``chi_sq``.

    A pair needs strictly more than ``min_xy`` shared buyers here, so pairs with exactly that many
    contribute to the slice means but are not scored.
    """
    substitutes = pairs.filter(
        (round_for_comparison("partial") > 1) & (col("hshd_xy") > min_xy)
    )
    return substitutes.withColumn("chi_sq", _chi_square("hshd_diff", "e_diff"))


def add_complement_chi_square(pairs: DataFrame) -> DataFrame:
    """Add ``comp_chi_sq``. It is unsigned: counts below and above expectation score the same."""
    return pairs.withColumn(
        "comp_chi_sq", _chi_square("hshd_same", "e_same", _COUNT_TOLERANCE)
    )


def add_pair_distances(pairs: DataFrame) -> DataFrame:
    """Add each score's total per ``brand_x``, the pair's share of it and distance (1 / share)."""
    for prefix in ("", "comp_"):
        score_col = f"{prefix}chi_sq"
        total = zero_if_null(_brand_total(score_col))
        share = safe_divide(score_col, total)
        distance = safe_divide(lit(1), share)
        pairs = pairs.withColumns(
            {
                f"{score_col}_tot": total,
                f"{score_col}_pct": share,
                f"{prefix}chi_dist": distance,
            }
        )
    return pairs


def substitution_scores(
    purchases: DataFrame, min_xy: int = 1, grid: DataFrame | None = None
) -> DataFrame:
    """Compute scores, shares and distances for substitute pairs, limited to ``grid`` if given."""
    pairs = compute_pair_expectations(filter_to_grid(purchases, grid), min_xy)
    scored = add_complement_chi_square(compute_substitution_chi_square(pairs, min_xy))
    return add_pair_distances(scored).select(*PAIR_KEY, *SCORE_MEASURES)


def with_empty_slices(scores: DataFrame, grid: DataFrame) -> DataFrame:
    """Add a row with null brands and zero measures for each slice of the grid without scores."""
    null_brands = {name: lit(None).cast("string") for name in BRAND_PAIR_KEYS}
    zero_measures = {name: lit(0) for name in SCORE_MEASURES}
    return scores.unionByName(
        find_empty_slices(grid, scores).withColumns(null_brands | zero_measures)
    )


def compute_complement_scores(pairs: DataFrame, min_xy: int = 1) -> DataFrame:
    """Score pairs bought together more than expected, including any that are also substitutes."""
    complements = pairs.withColumn(
        "comp_index", safe_divide("hshd_same", "e_same")
    ).filter((round_for_comparison("comp_index") > 1) & (col("hshd_xy") > min_xy))
    share = safe_divide("comp_chi_sq", _brand_total("comp_chi_sq"))
    return complements.withColumn(
        "comp_chi_sq", _chi_square("hshd_same", "e_same")
    ).select(
        *PAIR_KEY,
        "hshd_same",
        "comp_index",
        "comp_chi_sq",
        share.alias("comp_chi_sq_pct"),
    )


def strength_sort_key() -> Column:
    """Return ``chi_sq`` rounded for use as a sort key."""
    return round_for_comparison("chi_sq", _STRENGTH_DECIMALS)


def top_substitutes(scores: DataFrame, count: int = 3) -> DataFrame:
    """Return each brand's top ``count`` substitutes per slice, with their cumulative share."""
    brand_keys = [*SLICE_KEYS, "brand_x"]
    ranked = top_n_per_group(
        scores,
        count,
        [strength_sort_key().desc(), "brand_y"],
        brand_keys,
        "substitute_rank",
    )
    cumulative_share = F.sum("chi_sq_pct").over(
        Window.partitionBy(*brand_keys).orderBy("substitute_rank")
    )
    top_substitutes = ranked.select(
        *brand_keys, "substitute_rank", "brand_y", "chi_sq", "chi_sq_pct"
    )
    return top_substitutes.withColumn("cumulative_pct", cumulative_share)


def _chi_square(observed: str, expected: str, tolerance: float = 0.0) -> Column:
    diff = col(observed) - col(expected)
    return safe_divide(
        when(F.abs(diff) > tolerance, diff * diff).otherwise(0.0), expected
    )


def _brand_total(score_col: str) -> Column:
    return F.sum(score_col).over(Window.partitionBy(*SLICE_KEYS, "brand_x"))
