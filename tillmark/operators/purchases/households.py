"""Household identity resolution and panel sampling."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    size,
    xxhash64,
)

from tillmark.columns import BASKET, CONVERTED_HOUSEHOLD, HOUSEHOLD, QUARTER
from tillmark.functions.numeric import zero_if_null
from tillmark.functions.predicates import all_not_null
from tillmark.operators.core.components import connected_components
from tillmark.operators.core.grouping import join_salted
from tillmark.operators.core.ordering import with_position
from tillmark.sources.scratch import materialize


def resolve_identity_groups(lines: DataFrame) -> DataFrame:
    """Map each household id to the minimum id linked to it by card conversions, and add the group size.

    Links are undirected and transitive, so each group is a connected component.
    """
    edges = materialize(lines.select(HOUSEHOLD, CONVERTED_HOUSEHOLD).distinct())
    components = connected_components(edges, HOUSEHOLD, CONVERTED_HOUSEHOLD)
    non_root_counts = components.groupBy(col("root").alias("group_id")).agg(
        count("*").alias("others")
    )
    household_ids = edges.select(
        explode(array(HOUSEHOLD, CONVERTED_HOUSEHOLD)).alias(HOUSEHOLD)
    )
    groups = materialize(
        household_ids.dropna()
        .distinct()
        .join(components.withColumnRenamed("node", HOUSEHOLD), HOUSEHOLD, "left")
        .select(HOUSEHOLD, coalesce("root", HOUSEHOLD).alias("group_id"))
    )
    with_counts = join_salted(groups, non_root_counts, ["group_id"], [HOUSEHOLD])
    return with_counts.select(
        *groups.columns, (zero_if_null("others") + 1).alias("group_size")
    )


def merge_households(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Replace each household id with the id of its identity group."""
    id_mapping = groups.filter(col(HOUSEHOLD) != col("group_id")).select(
        HOUSEHOLD, "group_id"
    )
    joined = join_salted(df, id_mapping, [HOUSEHOLD], [BASKET])
    return joined.withColumn(HOUSEHOLD, coalesce("group_id", HOUSEHOLD)).select(
        *df.columns
    )


def sample_household_panel(
    lines: DataFrame, sampling_interval: int = 10, seed: int = 0
) -> DataFrame:
    """Draw a stratified household sample whose weights sum to the total household count.

    Households are stratified by their number of active quarters, and each stratum contributes exactly
    ``ceil(size / sampling_interval)`` of them. Selection uses a seeded hash of the id, so it is
    independent of row order and partitioning.
    """
    households = (
        lines.filter(all_not_null(HOUSEHOLD))
        .groupBy(HOUSEHOLD)
        .agg(
            size(collect_set(QUARTER)).alias("stratum"), count("*").alias("line_count")
        )
    )
    sampling_hash = xxhash64(lit(seed), HOUSEHOLD)
    sample_size = ceil(col("group_size") / sampling_interval)
    return (
        with_position(households, [sampling_hash, HOUSEHOLD], by=["stratum"])
        .filter(col("position") <= sample_size)
        .select(
            HOUSEHOLD,
            "stratum",
            "line_count",
            (col("group_size") / sample_size).alias("weight"),
        )
    )


def panel_lines(lines: DataFrame, panel: DataFrame) -> DataFrame:
    """Filter lines to the panel's households and add each household's ``weight``."""
    weights = panel.select(HOUSEHOLD, "weight")
    weighted = join_salted(
        lines.filter(all_not_null(HOUSEHOLD)), weights, [HOUSEHOLD], [BASKET]
    )
    return weighted.filter(all_not_null("weight"))
