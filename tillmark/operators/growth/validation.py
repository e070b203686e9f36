"""Backtest evaluation reports, computed as small aggregates of the scored rows."""

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from tillmark.columns import ITEM_KEYS, MODEL, ROW_ID
from tillmark.functions.aggregates import safe_corr
from tillmark.functions.numeric import safe_divide
from tillmark.operators.core.grouping import join_group_values
from tillmark.operators.core.ordering import with_position
from tillmark.operators.growth.eligibility import DEFAULT_RULES, GrowthRules
from tillmark.operators.growth.ranking import (
    GAIN,
    GROWTH,
    NUM_QUINTILES,
    TIE_BREAK_COLUMNS,
)

GROWTH_MEASURES = ("actual_score", GROWTH, GAIN, "target_sales")
CLASS_MEASURES = (*GROWTH_MEASURES, "predicted_score", "preperiod_sales", "numstores")

# Maps each class to its (actual, predicted) winner flags.
_CONFUSION_CLASSES = {"TP": (1, 1), "FP": (0, 1), "FN": (1, 0), "TN": (0, 0)}

# Confusion report metrics: each label maps to its (numerator, denominator) SQL expressions.
_TOTAL_SQL = "tp + tn + fp + fn"
_CONFUSION_CELLS = {
    "TP": ("tp", _TOTAL_SQL),
    "TN": ("tn", _TOTAL_SQL),
    "FP": ("fp", _TOTAL_SQL),
    "FN": ("fn", _TOTAL_SQL),
}
_CLASS_RATES = {
    "TPR": ("tp", "tp + fn"),
    "FNR": ("fn", "tp + fn"),
    "TNR": ("tn", "tn + fp"),
    "FPR": ("fp", "tn + fp"),
}
_PREDICTIVE_VALUES = {
    "Precision-Good": ("tp", "tp + fp"),
    "Failure-Bad": ("fp", "tp + fp"),
    "Precision-Bad": ("tn", "tn + fn"),
    "Failure-Good": ("fn", "tn + fn"),
}
_ACCURACY = {
    "Overall Accuracy Rate": ("tp + tn", _TOTAL_SQL),
    "Overall Error Rate": ("fp + fn", _TOTAL_SQL),
}
_REPORT_METRICS = _CONFUSION_CELLS | _CLASS_RATES | _PREDICTIVE_VALUES | _ACCURACY


def with_classification(scored: DataFrame) -> DataFrame:
    """Label each row with its confusion matrix class: ``TP``, ``FP``, ``FN`` or ``TN``."""
    return scored.withColumn("classification", _class_label())


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group, or overall if ``by`` is empty."""
    counts = [
        count_if(_is_class(label)).alias(label.lower()) for label in _CONFUSION_CLASSES
    ]
    return scored.groupBy(*by).agg(*counts)


def confusion_cells(scored: DataFrame) -> DataFrame:
    """Return the four cells of the confusion matrix, as counts and as shares of all rows."""
    return _build_report(scored, _CONFUSION_CELLS)


def class_rates(scored: DataFrame) -> DataFrame:
    """Return the true positive, false negative, true negative and false positive rates."""
    return _build_report(scored, _CLASS_RATES)


def predictive_values(scored: DataFrame) -> DataFrame:
    """Return the positive and negative predictive values and their complements."""
    return _build_report(scored, _PREDICTIVE_VALUES)


def accuracy(scored: DataFrame) -> DataFrame:
    """Return the overall accuracy and error rate."""
    return _build_report(scored, _ACCURACY)


def confusion_report(scored: DataFrame) -> DataFrame:
    """Return confusion matrix cells, class rates, predictive values and accuracy (always 14 rows)."""
    return _build_report(scored, _REPORT_METRICS)


def confusion_reports(scored: DataFrame, groups: DataFrame) -> DataFrame:
    """Return a ``confusion_report`` per row of ``groups``, including groups with no scored rows."""
    counts = groups.join(
        confusion_counts(scored, groups.columns), groups.columns, "left"
    )
    return _unpivot_metrics(counts.fillna(0), _REPORT_METRICS, groups.columns)


def group_performance(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute confusion counts, precision, recall and accuracy per separately backtested group."""
    return confusion_counts(scored, [*by, "cutoff"]).selectExpr(
        *by,
        f"{_TOTAL_SQL} AS scored_brands",
        *("cutoff", "tp", "fp", "fn", "tn"),
        "try_divide(tp, tp + fp) AS precision_rate",
        "try_divide(tp, tp + fn) AS recall_rate",
        f"try_divide(tp + tn, {_TOTAL_SQL}) AS accuracy_rate",
    )


def score_correlations(scored: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations of predicted vs. actual score, rank and category rank."""
    predicted_cols = ("predicted_score", "pred_rank", "pred_category_rank")
    actual_cols = ("actual_score", "actual_rank", "actual_category_rank")
    correlations = [
        struct(
            lit(predicted_col).alias("predicted_measure"),
            lit(actual_col).alias("actual_measure"),
            safe_corr(predicted_col, actual_col).alias("correlation"),
        )
        for predicted_col, actual_col in product(predicted_cols, actual_cols)
    ]
    return scored.agg(array(*correlations).alias("cells")).select(inline("cells"))


def quintile_crosstab(scored: DataFrame) -> DataFrame:
    """Return the distribution of actual quintiles per predicted quintile, including empty cells."""
    quintile_cols = ("pred_quintile", "actual_quintile")
    observations = scored.select(*quintile_cols, lit(1).alias("brand_count"))
    all_cells = scored.sparkSession.range(
        0, NUM_QUINTILES**2, numPartitions=1
    ).selectExpr(
        f"int(id DIV {NUM_QUINTILES}) + 1", f"int(id % {NUM_QUINTILES}) + 1", "0"
    )
    row_total = F.sum("brand_count").over(Window.partitionBy("pred_quintile"))
    return (
        observations.union(all_cells)
        .groupBy(*quintile_cols)
        .agg(F.sum("brand_count").alias("brand_count"))
        .withColumn("share", safe_divide("brand_count", row_total))
    )


def quintile_profile(scored: DataFrame) -> DataFrame:
    """Compute the mean actual growth of the brands in each predicted quintile."""
    return scored.groupBy("pred_quintile").agg(*_profile_aggregates(GROWTH_MEASURES))


def misclassification_profile(scored: DataFrame) -> DataFrame:
    """Compute the mean growth, prediction and size of the brands in each confusion class."""
    return scored.groupBy(_class_label().alias("classification")).agg(
        *_profile_aggregates(CLASS_MEASURES)
    )


def compare_backtests(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each brand row in either backtest with its old and new ranks, class and change type."""
    fields = {"actual_rank": col("actual_rank"), "pred_rank": col("pred_rank")}
    fields |= {"class": _class_label(), "item": struct(*ITEM_KEYS)}
    before, after = (
        scored.select(
            ROW_ID,
            *(column.alias(f"{prefix}_{name}") for name, column in fields.items()),
        )
        for prefix, scored in (("old", old), ("new", new))
    )
    change_type = (
        when(isnull("old_class"), "entered")
        .when(isnull("new_class"), "left")
        .when(col("old_class") == col("new_class"), "same_class")
        .otherwise("reclassified")
    )
    item_cols = [
        coalesce("new_item", "old_item")[name].alias(name) for name in ITEM_KEYS
    ]
    return before.join(after, ROW_ID, "full").select(
        ROW_ID,
        *item_cols,
        change_type.alias("change_type"),
        *before.columns[1:-1],
        *after.columns[1:-1],
    )


def winner_profile(ranking: DataFrame, rules: GrowthRules = DEFAULT_RULES) -> DataFrame:
    """Compute the mean growth of the actual winners, an upper bound on model performance."""
    method = lit(f"Top{100 * rules.winner_quantile:g}Pctl").alias("method")
    winners = ranking.filter(col("actual_winner") == 1)
    return winners.groupBy(method, "cutoff").agg(*_profile_aggregates(GROWTH_MEASURES))


def cutoff_sweep(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and lift for the top 1, 2, ... 100 percent of predictions.

    Rows are pre-aggregated by the first percent that includes them, so at most 100 are exploded.
    """
    totals = scored.agg(
        count("*").alias("brands"), F.sum("actual_winner").alias("winners")
    )
    first_percent = expr("((pred_rank - 1) * 100) DIV brands + 1").cast("int")
    rank_and_score = struct("pred_rank", "predicted_score")
    sweep = (
        join_group_values(scored, totals)
        .groupBy("brands", "winners", first_percent.alias("first_percent"))
        .agg(
            F.sum("actual_winner").alias("tp"), F.max(rank_and_score).alias("last_pick")
        )
        .withColumn("top_percent", explode(sequence("first_percent", lit(100))))
        .groupBy("brands", "winners", "top_percent")
        .agg(F.sum("tp").alias("tp"), F.max("last_pick").alias("last_pick"))
    )
    precision = safe_divide("tp", "last_pick.pred_rank")
    return sweep.select(
        "top_percent",
        col("last_pick.pred_rank").alias("picked"),
        "tp",
        col("last_pick.predicted_score").alias("min_predicted_score"),
        precision.alias("precision_rate"),
        safe_divide("tp", "winners").alias("recall_rate"),
        safe_divide(precision, safe_divide("winners", "brands")).alias("lift"),
    )


def model_comparison(ranking: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compute true positives, precision, ROC AUC and score correlation for each model."""
    actual = ranking.select(
        *TIE_BREAK_COLUMNS, "actual_score", "actual_winner", "cutoff"
    )
    matched = actual.join(predictions.select(MODEL, ROW_ID, "prediction"), ROW_ID)
    ranked = with_position(
        matched, [desc("prediction"), *TIE_BREAK_COLUMNS], by=[MODEL]
    )
    is_predicted_winner = col("position") <= col("cutoff")
    true_positives = count_if(is_predicted_winner & (col("actual_winner") == 1))
    metrics = ranked.groupBy(MODEL).agg(
        count("*").alias("scored_brands"),
        true_positives.alias("tp"),
        safe_divide(true_positives, count_if(is_predicted_winner)).alias(
            "precision_rate"
        ),
        safe_corr("prediction", "actual_score").alias("correlation"),
    )
    return metrics.join(_roc_auc(ranked), MODEL).select(
        MODEL, "scored_brands", "tp", "precision_rate", "auc", "correlation"
    )


def _roc_auc(ranked: DataFrame) -> DataFrame:
    """Compute ROC AUC from the Mann-Whitney U statistic, avoiding a pairwise join.

    Tied predictions share their mean rank.
    """
    tie_groups = ranked.groupBy(MODEL, "prediction").agg(
        count("*").alias("rows"),
        F.sum("actual_winner").cast("double").alias("winners"),
        (F.max("group_size") - avg("position")).alias("rows_below"),
    )
    positives, total = F.sum("winners"), F.sum("rows")
    u_statistic = (
        F.sum(col("winners") * col("rows_below")) - positives * (positives - 1) / 2
    )
    return tie_groups.groupBy(MODEL).agg(
        safe_divide(u_statistic, positives * (total - positives)).alias("auc")
    )


def _class_label() -> Column:
    return coalesce(*(when(_is_class(label), label) for label in _CONFUSION_CLASSES))


def _is_class(label: str) -> Column:
    actual, predicted = _CONFUSION_CLASSES[label]
    return (col("actual_winner") == actual) & (col("predicted_winner") == predicted)


def _build_report(
    scored: DataFrame, metrics: Mapping[str, tuple[str, str]]
) -> DataFrame:
    return _unpivot_metrics(confusion_counts(scored), metrics)


def _unpivot_metrics(
    counts: DataFrame, metrics: Mapping[str, tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    stack_args = ", ".join(
        f"'{label}', {value}, {total}" for label, (value, total) in metrics.items()
    )
    stack_expr = (
        f"stack({len(metrics)}, {stack_args}) AS (classification, value, total)"
    )
    return counts.selectExpr(*by, stack_expr).withColumn(
        "percentage", safe_divide("value", "total")
    )


def _profile_aggregates(measures: Sequence[str]) -> list[Column]:
    return [
        count("*").alias("brand_count"),
        *(avg(m).alias(f"avg_{m}") for m in measures),
    ]
