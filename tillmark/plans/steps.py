"""Publishing steps shared by multiple jobs."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillmark.columns import BRAND_QUARTER_KEYS, QUARTER, WEEK
from tillmark.operators.growth.market import FEED_FIELDS, STATUS_OK, parse_market_feed
from tillmark.operators.purchases import repeat
from tillmark.operators.purchases.baskets import ACCEPTED, line_totals, with_line_status
from tillmark.operators.purchases.exposure_spans import Shopping
from tillmark.operators.purchases.penetration import (
    EXPOSURE_COLUMNS,
    brand_store_weeks,
    exposed_households,
    household_store_weeks,
)
from tillmark.operators.substitution.scores import with_empty_slices
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.plans.tables import BY_QUARTER, BY_QUARTER_IN_PLACE
from tillmark.sources.catalog import Layout, unsorted_writes
from tillmark.sources.scratch import materialize, run_concurrently
from tillmark.sources.warehouse import Warehouse

_VISIT_COUNT_COLUMNS = ("visits", "brand_repeats", "brand_repeaters")


class ReconciliationError(RuntimeError):
    """Raised when the stored totals do not match the source totals."""


def load_lines(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Publish accepted and quarantined purchase lines and their reconciled ``load_totals``."""
    lines_df = with_line_status(inputs.lines(strict=True))
    scope = inputs.scope()
    is_valid = col("status") == ACCEPTED
    valid_df = lines_df.filter(is_valid).drop("status")
    invalid_df = lines_df.filter(~is_valid)
    with unsorted_writes(inputs.spark):
        run_concurrently(
            partial(
                warehouse.replace,
                tables.ACCEPTED_LINES,
                valid_df,
                BY_QUARTER_IN_PLACE,
                scope,
            ),
            partial(
                warehouse.replace, "quarantined_lines", invalid_df, BY_QUARTER, scope
            ),
        )
    accepted_df = warehouse.scan(tables.ACCEPTED_LINES, scope).withColumn(
        "status", lit(ACCEPTED)
    )
    stored_df = accepted_df.unionByName(warehouse.scan("quarantined_lines", scope))
    totals_df = warehouse.replace(
        "load_totals", line_totals(stored_df, QUARTER, "status"), within=scope
    )
    _reconcile(lines_df, warehouse.scan("load_totals", scope))
    return totals_df


def load_market_feed(inputs: Inputs, warehouse: Warehouse, table: str) -> DataFrame:
    """Publish valid feed lines to ``table``, quarantine the rest, and return each line's status."""
    parsed_df = materialize(parse_market_feed(inputs.table("market_feed")))
    is_valid = col("status") == STATUS_OK
    valid_df = warehouse.replace(
        table, parsed_df.filter(is_valid).select("line_id", *FEED_FIELDS)
    )
    invalid_df = warehouse.replace(
        "quarantined_market_lines", parsed_df.filter(~is_valid).drop(*FEED_FIELDS)
    )
    stored_df = valid_df.withColumn("status", lit(STATUS_OK)).unionByName(
        invalid_df, allowMissingColumns=True
    )
    return stored_df.select("line_id", "status", *FEED_FIELDS)


def publish_repeat_tables(inputs: Inputs, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish baskets and the derived repeat-rate and store-week tables, and return them by name.

    Reads the purchase lines once. The baskets and both store-week tables share the same bucketing
    by store-week, which avoids a shuffle when building those tables and when joining the visits.
    """
    baskets_df = inputs.baskets()
    scope = inputs.scope()
    bucketed_layout = tables.build_store_week_layout(baskets_df)
    published = {
        tables.BASKETS: warehouse.replace(
            tables.BASKETS, baskets_df, bucketed_layout, scope
        )
    }
    purchases_df = warehouse.scan(tables.BASKETS, scope)

    def make_publisher(
        name: str, df: DataFrame, layout: Layout = BY_QUARTER
    ) -> Callable[[], None]:
        return lambda: published.update(
            {name: warehouse.replace(name, df, layout, scope)}
        )

    def publish_counts() -> None:
        activity_df = materialize(repeat.aggregate_brand_activity(purchases_df))
        run_concurrently(
            make_publisher(
                tables.BRAND_TOTALS,
                activity_df.select(*BRAND_QUARTER_KEYS, *repeat.TOTALS),
            ),
            make_publisher(
                "visit_counts",
                activity_df.select(*BRAND_QUARTER_KEYS, *_VISIT_COUNT_COLUMNS),
            ),
            make_publisher(
                tables.REPEAT_RATE,
                repeat.compute_rate_from_counts(activity_df),
                tables.SORTED_BY_BRAND,
            ),
        )

    run_concurrently(
        make_publisher(
            tables.BRAND_STORE_WEEKS, brand_store_weeks(purchases_df), bucketed_layout
        ),
        make_publisher(
            tables.HOUSEHOLD_STORE_WEEKS,
            household_store_weeks(purchases_df),
            bucketed_layout,
        ),
        publish_counts,
    )
    return published


def publish_missing_scores(
    inputs: Inputs, warehouse: Warehouse, layout: Layout
) -> None:
    """Publish the exposed households and substitution scores tables if they do not exist."""
    grid = inputs.grid()
    if not warehouse.has(tables.EXPOSED_HOUSEHOLDS):
        exposure_df = exposed_households(*inputs.store_weeks(grid), grid)
        warehouse.replace(tables.EXPOSED_HOUSEHOLDS, exposure_df, layout)
    if not warehouse.has(tables.SUBSTITUTION_SCORES):
        scores_df = with_empty_slices(inputs.scored_pairs(), grid)
        warehouse.replace(tables.SUBSTITUTION_SCORES, scores_df, layout)


def load_shopping_data(
    inputs: Inputs, warehouse: Warehouse | None, weeks: Sequence[int] | None
) -> Shopping:
    """Load shopping data for ``weeks``, or for all weeks if ``None``.

    Reads the tables staged by ``publish_repeat_tables`` if ``warehouse`` is given, otherwise the
    purchase lines.
    """
    if warehouse is not None:
        table_names = (
            tables.BASKETS,
            tables.BRAND_STORE_WEEKS,
            tables.HOUSEHOLD_STORE_WEEKS,
        )
        return Shopping(*map(warehouse.scan, table_names)).located(weeks)
    baskets_df = inputs.baskets().select(*EXPOSURE_COLUMNS)
    purchases_df = materialize(
        baskets_df if weeks is None else baskets_df.filter(col(WEEK).isin(list(weeks)))
    )
    return Shopping(purchases_df, purchases_df, household_store_weeks(purchases_df))


def _reconcile(lines_df: DataFrame, totals_df: DataFrame) -> None:
    source_totals = line_totals(lines_df).fillna(0).first().asDict()
    sum_exprs = [F.sum(column).alias(column) for column in source_totals]
    stored_totals = totals_df.agg(*sum_exprs).fillna(0).first().asDict()
    if stored_totals != source_totals:
        raise ReconciliationError(
            f"delivered {source_totals}, but stored {stored_totals}"
        )
