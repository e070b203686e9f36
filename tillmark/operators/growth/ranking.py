"""Growth scores and their ranks, quintiles and winner flags.

No step moves all brands into a single partition: moments use partial aggregation, ranks come from
a distributed sort, and quintile edges are derived from the ranks. When ``by`` is given, each group
is scored independently.
"""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lit,
    percentile_approx,
    rint,
    when,
)

from tillmark.columns import BRAND, CATEGORY, MODEL, TARGET_COLUMNS, ROW_ID
from tillmark.functions.aggregates import safe_stddev_pop
from tillmark.functions.numeric import (
    round_for_comparison,
    bin_index,
    to_flag,
    safe_divide,
)
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.grouping import with_aggregates
from tillmark.operators.core.ordering import with_dense_rank, with_position
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.predictions import join_predictions
from tillmark.sources.schemas import require_columns
from tillmark.sources.scratch import materialize, run_concurrently

GAIN = "target_sales_diff"
GROWTH = "target_cagr_sales"
TIE_BREAK_COLUMNS = (CATEGORY, BRAND, ROW_ID)
RANKED_COLUMNS = (*TIE_BREAK_COLUMNS, "preperiod_sales", *TARGET_COLUMNS)
NUM_QUINTILES = 5

# Approximate thresholds have a relative rank error of at most 1 / _THRESHOLD_ACCURACY.
_THRESHOLD_ACCURACY = 10_000


def with_sales_gain(features: DataFrame) -> DataFrame:
    """Add the sales gain from the pre-period to the target period."""
    require_columns(features, RANKED_COLUMNS, "brand features")
    return features.withColumn(GAIN, col("target_sales") - col("preperiod_sales"))


def standardize(
    df: DataFrame, z_score_cols: Mapping[str, str], by: Sequence[str] = ()
) -> DataFrame:
    """Add population z-scores given as ``{output column: measure}``; null if the variance is 0."""
    moments = {f"_mean_{name}": avg(measure) for name, measure in z_score_cols.items()}
    moments |= {
        f"_spread_{name}": safe_stddev_pop(measure)
        for name, measure in z_score_cols.items()
    }
    z_scores = {
        name: safe_divide(col(measure) - col(f"_mean_{name}"), f"_spread_{name}")
        for name, measure in z_score_cols.items()
    }
    return with_aggregates(df, by, **moments).withColumns(z_scores).drop(*moments)


def with_composite_score(
    df: DataFrame,
    output_col: str = "actual_score",
    measures: Sequence[str] = (GAIN, GROWTH),
    weights: Sequence[float] = (0.5, 0.5),
    by: Sequence[str] = (),
    constant: float | None = None,
) -> DataFrame:
    """Add the weighted sum of two measures' z-scores, or just the first where the second is 0.

    ``constant`` is the fallback z-score for a measure with zero variance. If it is not set, the
    affected rows are dropped.
    """
    first_measure, second_measure = measures
    first_weight, second_weight = weights
    first_z = col("_first")
    second_z = col("_second")
    weighted_sum = first_weight * first_z + second_weight * second_z
    return (
        standardize(df, {"_first": first_measure, "_second": second_measure}, by)
        .withColumns({z: coalesce(z, lit(constant)) for z in ("_first", "_second")})
        .filter(all_not_null("_first", "_second"))
        .withColumn(
            output_col,
            when(round_for_comparison(second_z) == 0, first_z).otherwise(weighted_sum),
        )
        .drop("_first", "_second")
    )


def with_global_rank(
    df: DataFrame, score_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the row number by descending score, and the total row count as ``ranked_rows``."""
    order_by = [
        round_for_comparison(score_col).desc(),
        *(key for key in TIE_BREAK_COLUMNS if key in df.columns),
    ]
    return with_position(
        df.drop("ranked_rows"), order_by, by, output_col, "ranked_rows"
    )


def with_quantile_bucket(
    ranked: DataFrame,
    score_col: str,
    rank_col: str,
    output_col: str,
    num_buckets: int = NUM_QUINTILES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add the score's quantile bucket to the output of ``with_global_rank``; 1 is best.

    Bucketing is by value, so tied scores share a bucket. A score exceeds an interpolated
    percentile if and only if it exceeds the score just below that percentile, so no interpolation
    is needed.
    """
    rounded_score = round_for_comparison(score_col)
    edges = {}
    for k in range(1, num_buckets):
        edge_rank = expr(f"ranked_rows - ({k} * (ranked_rows - 1)) DIV {num_buckets}")
        edges[f"_edge_{k}"] = F.max(when(col(rank_col) == edge_rank, rounded_score))
    bucket = num_buckets - bin_index(rounded_score, edges)
    return (
        with_aggregates(ranked, by, **edges).withColumn(output_col, bucket).drop(*edges)
    )


def category_rank(
    df: DataFrame, score_col: str, output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the dense rank by descending score within each category, treating null as a category."""
    return with_dense_rank(
        df, round_for_comparison(score_col), [*by, CATEGORY], output_col, [ROW_ID]
    )


def with_winner_cutoff(
    ranked: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``cutoff``, the last winning rank: the rank at ``winner_quantile``, rounded half to even."""
    quantile_rank = 1 + rules.winner_quantile * (col("ranked_rows") - 1)
    return ranked.withColumn("cutoff", rint(quantile_rank).cast("long"))


def flag_winners(df: DataFrame, rank_col: str, output_col: str) -> DataFrame:
    """Add a flag that is 1 for ranks up to and including ``cutoff``, and 0 otherwise."""
    return df.withColumn(output_col, to_flag(col(rank_col) <= col("cutoff")))


def with_growth_scores(eligible: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the sales gain and ``actual_score``, a composite of sales gain and growth rate."""
    return with_composite_score(materialize(with_sales_gain(eligible)), by=by)


def with_actual_winners(
    eligible: DataFrame, rules: GrowthRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Add the actual growth score with its rank, cutoff and winner flag."""
    ranked = with_global_rank(
        with_growth_scores(eligible, by), "actual_score", "actual_rank", by
    )
    return flag_winners(
        with_winner_cutoff(ranked, rules), "actual_rank", "actual_winner"
    )


def with_predicted_winners(
    ranking: DataFrame, predictions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the predicted score, rank and winner flag, dropping rows without a prediction.

    Predicted winners use the same rank cutoff as actual winners.
    """
    predicted = join_predictions(
        ranking, predictions, also=set(by) - set(ranking.columns)
    )
    ranked = with_global_rank(predicted, "predicted_score", "pred_rank", by)
    return flag_winners(ranked, "pred_rank", "predicted_winner")


def growth_ranking(
    eligible: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Apply ``with_actual_winners`` across all brands and add the actual quintile."""
    ranked = with_actual_winners(eligible, rules)
    return with_quantile_bucket(
        ranked, "actual_score", "actual_rank", "actual_quintile"
    )


def backtest(ranking: DataFrame, predictions: DataFrame) -> DataFrame:
    """Apply ``with_predicted_winners`` across all brands and add the predicted quintile."""
    ranked = with_predicted_winners(ranking, predictions)
    return with_quantile_bucket(ranked, "predicted_score", "pred_rank", "pred_quintile")


def backtest_with_category_ranks(
    eligible: DataFrame, predictions: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Backtest the eligible brands, also ranking actual and predicted scores within each category.

    The four sorts run concurrently and shuffle only keys and scores.
    """

    def rank_globally(score_type: str, prefix: str) -> DataFrame:
        score_col = f"{score_type}_score"
        rank_col = f"{prefix}_rank"
        ranked = with_global_rank(
            scored[score_type].select(*TIE_BREAK_COLUMNS, score_col),
            score_col,
            rank_col,
        )
        bucketed = with_quantile_bucket(
            ranked, score_col, rank_col, f"{prefix}_quintile"
        )
        cutoff_cols = ["cutoff"] if score_type == "actual" else []
        return with_winner_cutoff(bucketed, rules).select(
            ROW_ID, rank_col, f"{prefix}_quintile", *cutoff_cols
        )

    def rank_within_category(score_type: str, prefix: str) -> DataFrame:
        score_col = f"{score_type}_score"
        rank_col = f"{prefix}_category_rank"
        ranked = category_rank(
            scored[score_type].select(CATEGORY, ROW_ID, score_col), score_col, rank_col
        )
        return materialize(ranked.select(ROW_ID, rank_col))

    all_scores = materialize(
        join_predictions(with_growth_scores(eligible), predictions, how="left")
    )
    scored = {
        "actual": all_scores,
        "predicted": all_scores.filter(all_not_null("predicted_score")),
    }
    rank_args = (("actual", "actual"), ("predicted", "pred"))
    rank_fns = (rank_globally, rank_within_category)
    rank_dfs = run_concurrently(
        *(partial(fn, *args) for args in rank_args for fn in rank_fns)
    )
    joined = reduce(
        lambda acc, rank_df: acc.join(rank_df, ROW_ID), rank_dfs, scored["predicted"]
    )
    flagged = flag_winners(joined, "actual_rank", "actual_winner")
    return flag_winners(flagged, "pred_rank", "predicted_winner")


def backtest_each_model(ranking: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add predicted ranks, quintiles and winner flags for every model, using two sorts in total."""
    ranked = with_predicted_winners(ranking, predictions, [MODEL])
    bucketed = with_quantile_bucket(
        ranked, "predicted_score", "pred_rank", "pred_quintile", by=[MODEL]
    )
    return category_rank(bucketed, "predicted_score", "pred_category_rank", [MODEL])


def reweighted_ranking(
    ranking: DataFrame, measures: Sequence[str], weights: Sequence[float]
) -> DataFrame:
    """Add a ranking by an alternative composite score; ``rank_shift`` is the positions gained."""
    scored = with_composite_score(ranking, "weighted_score", measures, weights)
    ranked = with_global_rank(scored, "weighted_score", "weighted_rank")
    flagged = flag_winners(ranked, "weighted_rank", "weighted_winner")
    return flagged.withColumn("rank_shift", col("actual_rank") - col("weighted_rank"))


def estimate_quintiles(
    scored: DataFrame, rules: GrowthRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``est_quintile`` and ``est_winner`` using approximate percentiles to avoid a sort."""
    row_count = max(scored.count(), 1)
    cutoff = round(1 + rules.winner_quantile * (row_count - 1))
    offsets = [
        k * (row_count - 1) // NUM_QUINTILES for k in range(1, NUM_QUINTILES)
    ] + [row_count - cutoff]
    percentiles = [(offset + 0.5) / row_count for offset in offsets]
    rounded_score = round_for_comparison("actual_score")
    *edges, winner_threshold = (
        col("_thresholds")[index] for index in range(NUM_QUINTILES)
    )
    estimates = {
        "est_quintile": NUM_QUINTILES - bin_index(rounded_score, edges),
        "est_winner": to_flag(rounded_score >= winner_threshold),
    }
    thresholds = percentile_approx(rounded_score, percentiles, _THRESHOLD_ACCURACY)
    return (
        with_aggregates(scored, _thresholds=thresholds)
        .withColumns(estimates)
        .drop("_thresholds")
    )
