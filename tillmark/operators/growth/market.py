"""Total market sales from the data supplier, used to distinguish small brands from large ones."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from tillmark.columns import BRAND
from tillmark.functions.numeric import finite_or_null, zero_if_null
from tillmark.functions.predicates import all_not_null
from tillmark.functions.text import split_csv_line, is_plain_number, unquote
from tillmark.sources.schemas import require_columns

MARKET_SALES = "total_us_sales"
MARKET_COLUMNS = (BRAND, MARKET_SALES)
FEED_FIELDS = (BRAND, "channel", MARKET_SALES)
STATUS_OK = "ok"


def market_totals(market_sales: DataFrame) -> DataFrame:
    """Sum sales per brand across all channels; a brand with no finite amounts gets 0."""
    require_columns(market_sales, MARKET_COLUMNS, "market sales")
    total = zero_if_null(F.sum(finite_or_null(MARKET_SALES)))
    return (
        market_sales.filter(all_not_null(BRAND))
        .groupBy(BRAND)
        .agg(total.alias(MARKET_SALES))
    )


def parse_market_feed(feed: DataFrame) -> DataFrame:
    """Parse non-header lines into a ``status`` and typed fields, which are null for invalid lines.

    Each line is validated independently, so an unclosed quote cannot corrupt later lines. Spark's
    CSV reader is too permissive for this: it accepts stray quotes and amounts such as ``1e9``.
    """
    fields = {
        name: unquote(col("fields")[index]) for index, name in enumerate(FEED_FIELDS)
    }
    status = (
        when(isnull("fields"), "malformed")
        .when(isnull(BRAND), "no_brand")
        .when(~is_plain_number(MARKET_SALES), "bad_amount")
        .otherwise(STATUS_OK)
    )
    is_valid = col("status") == STATUS_OK
    return (
        feed.filter(col("line_no") != 1)
        .withColumn("fields", split_csv_line("raw_line", len(FEED_FIELDS)))
        .withColumns(fields)
        .withColumn("status", status)
        .withColumns({name: when(is_valid, col(name)) for name in FEED_FIELDS})
        .withColumn(MARKET_SALES, col(MARKET_SALES).try_cast("double"))
        .drop("fields")
    )
