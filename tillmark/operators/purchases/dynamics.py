"""Quarter-over-quarter buyer dynamics: trial, retention, lapse and switching.

Household histories are first aggregated to quarter indexes, so array and window sizes are bounded
by the calendar and the assortment. Quarters outside the calendar are ignored.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    flatten,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    when,
)

from tillmark.columns import (
    BRAND,
    BRAND_QUARTER_KEYS,
    CATEGORY,
    HOUSEHOLD,
    ITEM_KEYS,
    QUARTER,
    SLICE_KEYS,
)
from tillmark.functions.aggregates import collect_sorted_set
from tillmark.functions.numeric import zero_if_null, safe_divide
from tillmark.functions.predicates import all_not_null
from tillmark.operators.purchases.calendar import (
    QUARTER_NO,
    index_quarters,
    with_quarter_no,
)
from tillmark.sources.scratch import materialize

_STEPS_PER_CHECKPOINT = 8


def buyer_flow(baskets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per brand and quarter.

    ``switched_hhs`` counts the lapsed buyers who still buy the category.
    """
    quarter = col(QUARTER_NO)
    bought_this_quarter = array_contains("quarters", quarter)
    bought_last_quarter = array_contains("quarters", quarter - 1)
    is_trial = quarter == array_min("quarters")
    segments = {
        "new_hhs": is_trial,
        "retained_hhs": bought_this_quarter & bought_last_quarter,
        "returning_hhs": bought_this_quarter & ~bought_last_quarter & ~is_trial,
        "lapsed_hhs": ~bought_this_quarter,
        "switched_hhs": ~bought_this_quarter
        & array_contains("category_quarters", quarter),
    }
    household_window = Window.partitionBy(HOUSEHOLD, CATEGORY)
    with_next_quarters = array_union(
        "quarters", transform("quarters", lambda quarter_no: quarter_no + 1)
    )
    return (
        _collect_purchase_quarters(baskets, calendar)
        .withColumn(
            "category_quarters", flatten(collect_set("quarters").over(household_window))
        )
        .withColumn(QUARTER_NO, explode(with_next_quarters))
        .groupBy(*ITEM_KEYS, QUARTER_NO)
        .agg(*(count_if(condition).alias(name) for name, condition in segments.items()))
        .join(index_quarters(calendar), QUARTER_NO)
        .select(*BRAND_QUARTER_KEYS, *segments)
    )


def compute_trial_repeat_cohorts(baskets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute quarterly retention per item, with buyers grouped into cohorts by first purchase quarter."""
    cohorts = (
        _collect_purchase_quarters(baskets, calendar)
        .select(
            *ITEM_KEYS,
            array_min("quarters").alias(QUARTER_NO),
            explode("quarters").alias("at"),
        )
        .groupBy(*ITEM_KEYS, QUARTER_NO, (col("at") - col(QUARTER_NO)).alias("age"))
        .count()
        .groupBy(*ITEM_KEYS, QUARTER_NO)
        .agg(map_from_entries(collect_list(struct("age", "count"))).alias("buyers"))
        .join(index_quarters(calendar), QUARTER_NO)
    )
    cohort_size = col("buyers")[0]
    active_buyers = zero_if_null(try_element_at("buyers", "quarters_since"))
    cohort_ages = explode(sequence(lit(0), "later_quarters"))
    return cohorts.withColumn("quarters_since", cohort_ages).select(
        *ITEM_KEYS,
        col(QUARTER).alias("trial_quarter"),
        "quarters_since",
        cohort_size.alias("cohort_hhs"),
        active_buyers.alias("active_hhs"),
        safe_divide(active_buyers, cohort_size).alias("retention"),
    )


def compute_favorite_switching(ranked: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count households per favorite-brand transition across consecutive quarters, keyed by the later one.

    Ties go to the brand that sorts first. Keeping the same brand counts as a self-transition.
    """
    household_window = Window.partitionBy(HOUSEHOLD, CATEGORY).orderBy(QUARTER_NO)
    is_consecutive = lag(QUARTER_NO).over(household_window) == col(QUARTER_NO) - 1
    favorites = (
        ranked.filter(col("product_rank") == 1)
        .groupBy(HOUSEHOLD, *SLICE_KEYS)
        .agg(F.min(BRAND).alias("to_brand"))
    )
    outgoing_total = F.sum("households").over(
        Window.partitionBy(*SLICE_KEYS, "from_brand")
    )
    return (
        with_quarter_no(favorites, calendar)
        .withColumn(
            "from_brand", when(is_consecutive, lag("to_brand").over(household_window))
        )
        .filter(all_not_null("from_brand"))
        .groupBy(*SLICE_KEYS, "from_brand", "to_brand")
        .agg(count("*").alias("households"))
        .withColumn("switch_share", safe_divide("households", outgoing_total))
    )


def project_brand_shares(switching: DataFrame, steps: int = 8) -> DataFrame:
    """Return each brand's starting share of favorites and its Markov projection after ``steps`` quarters.

    Each step is a sparse matrix-vector product (a join and a sum) over all categories at once.
    """
    transitions = materialize(_compute_transition_probabilities(switching))
    incoming_total = F.sum("households")
    initial_shares = transitions.groupBy(CATEGORY, col("to_brand").alias(BRAND)).agg(
        safe_divide(
            incoming_total, F.sum(incoming_total).over(Window.partitionBy(CATEGORY))
        ).alias("start_share")
    )
    shares = initial_shares.withColumnRenamed("start_share", "projected_share")
    for step in range(steps):
        if step > 0 and step % _STEPS_PER_CHECKPOINT == 0:
            shares = materialize(shares)
        shares = (
            shares.withColumnRenamed(BRAND, "from_brand")
            .join(transitions, [CATEGORY, "from_brand"])
            .groupBy(CATEGORY, col("to_brand").alias(BRAND))
            .agg(F.sum(col("projected_share") * col("chance")).alias("projected_share"))
        )
    return initial_shares.join(shares, list(ITEM_KEYS))


def _collect_purchase_quarters(baskets: DataFrame, calendar: DataFrame) -> DataFrame:
    buyers = with_quarter_no(baskets, calendar).groupBy(HOUSEHOLD, *ITEM_KEYS)
    return buyers.agg(collect_sorted_set(QUARTER_NO).alias("quarters"))


def _compute_transition_probabilities(switching: DataFrame) -> DataFrame:
    """Aggregate transitions across quarters and add their probability as ``chance``.

    Every brand gets a self-transition, with zero households if none was observed. Brands with no
    incoming transitions therefore stay in the result, and those with no outgoing ones keep their share.
    """
    transitions = switching.select(CATEGORY, "from_brand", "to_brand", "households")
    self_transitions = transitions.select(
        CATEGORY, explode(array("from_brand", "to_brand")).alias("from_brand")
    )
    self_transitions = self_transitions.withColumns(
        {"to_brand": col("from_brand"), "households": lit(0)}
    )
    outgoing_total = F.sum("households").over(
        Window.partitionBy(CATEGORY, "from_brand")
    )
    return (
        transitions.unionByName(self_transitions)
        .groupBy(CATEGORY, "from_brand", "to_brand")
        .agg(F.sum("households").alias("households"))
        .withColumn(
            "chance", coalesce(safe_divide("households", outgoing_total), lit(1.0))
        )
    )
