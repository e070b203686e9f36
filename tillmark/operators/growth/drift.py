"""Feature drift between two cohorts of brands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    isnotnull,
    isnull,
    lit,
    log,
    when,
)

from tillmark.columns import MODEL_INPUTS, ROW_ID
from tillmark.functions.aggregates import sum_where
from tillmark.functions.numeric import bin_index, finite_or_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.ordering import with_position

NUM_BINS = 10
# Lower bound on a bin's share, so that an empty bin does not make the PSI infinite.
MIN_SHARE = 0.0001

_EDGE_COLUMNS = tuple(f"edge_{k}" for k in range(1, NUM_BINS))


def feature_drift(
    history: DataFrame, current: DataFrame, features: Sequence[str] = MODEL_INPUTS
) -> DataFrame:
    """Compute the population stability index (PSI) of each feature.

    Bins are the exact deciles of ``history``. Missing values get a separate bin and are also
    counted for each cohort.
    """
    history_values = _unpivot_features(history, features)
    current_values = _unpivot_features(current, features)
    combined = history_values.withColumn("is_history", lit(True)).unionByName(
        current_values.withColumn("is_history", lit(False))
    )
    value_bin = when(isnotnull("value"), bin_index("value", _EDGE_COLUMNS))
    p = _clipped_share("history_rows")
    q = _clipped_share("current_rows")
    drift_metrics = (
        # The edges are small enough to broadcast: one row per feature.
        combined.join(broadcast(_decile_edges(history_values)), "feature", "left")
        .groupBy("feature", value_bin.alias("bin"))
        .agg(
            count_if("is_history").alias("history_rows"),
            count_if(~col("is_history")).alias("current_rows"),
        )
        .withColumn("term", (q - p) * log(q / p))
        .groupBy("feature")
        .agg(
            F.sum("term").alias("psi"),
            sum_where(isnull("bin"), "history_rows").alias("history_missing"),
            sum_where(isnull("bin"), "current_rows").alias("current_missing"),
        )
    )
    all_features = history.sparkSession.tvf.explode(lit(list(features))).toDF("feature")
    return all_features.join(drift_metrics, "feature", "left").fillna(0)


def _unpivot_features(cohort: DataFrame, features: Sequence[str]) -> DataFrame:
    numeric_df = cohort.withColumns(
        {name: col(name).cast("double") for name in features}
    )
    values = numeric_df.unpivot(ROW_ID, list(features), "feature", "value")
    return values.withColumn("value", finite_or_null("value"))


def _decile_edges(values: DataFrame) -> DataFrame:
    ranked = with_position(
        values.filter(all_not_null("value")), ["value", ROW_ID], by=["feature"]
    )
    edge_exprs = [
        f"max(IF(position = ({k} * group_size + {NUM_BINS - 1}) DIV {NUM_BINS}, value, NULL)) AS {name}"
        for k, name in enumerate(_EDGE_COLUMNS, 1)
    ]
    return ranked.groupBy("feature").agg(*map(expr, edge_exprs))


def _clipped_share(count_col: str) -> Column:
    cohort_size = F.sum(count_col).over(Window.partitionBy("feature"))
    return greatest(safe_divide(count_col, cohort_size), lit(MIN_SHARE))
