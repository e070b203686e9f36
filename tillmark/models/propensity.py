"""Propensity model for whether a household repurchases a brand in the next quarter."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lead, log, log1p

from tillmark.columns import BASKET, BRAND, CATEGORY, HOUSEHOLD, ITEM_KEYS, QUARTER
from tillmark.functions.numeric import to_flag, zero_if_null, safe_divide
from tillmark.models.growth import has_both_labels
from tillmark.operators.purchases.calendar import QUARTER_NO, index_quarters

LABEL = "bought_again"
FEATURES = (
    "log_visits",
    "log_units",
    "log_previous_visits",
    "log_visit_rate",
    "log_category_rate",
    "brand_share",
    "buying_rate",
    "history_weight",
)


def build_repeat_samples(baskets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Build the features and label for each household, item and quarter with a purchase.

    Features use only the sample's own quarter and earlier ones. Purchase history is normalized to
    per-quarter rates so that samples from early and late quarters are comparable.
    """
    quarter = col(QUARTER_NO)
    visits = col("visits")
    category_window = Window.partitionBy(HOUSEHOLD, CATEGORY).orderBy(quarter)
    brand_window = Window.partitionBy(HOUSEHOLD, CATEGORY, BRAND).orderBy(quarter)
    elapsed_quarters = quarter + 1
    brand_visits = F.sum(visits).over(brand_window)
    features = {
        "log_visits": log(visits),
        "log_units": log("units"),
        "log_previous_visits": log1p(
            zero_if_null(F.sum(visits).over(brand_window.rangeBetween(-1, -1)))
        ),
        "log_visit_rate": log(brand_visits / elapsed_quarters),
        "log_category_rate": log(col("category_visits") / elapsed_quarters),
        "brand_share": safe_divide(brand_visits, "category_visits"),
        "buying_rate": count("*").over(brand_window) / elapsed_quarters,
        "history_weight": 1 / elapsed_quarters,
    }
    label = to_flag(lead(quarter).over(brand_window) == quarter + 1)
    return (
        baskets.groupBy(HOUSEHOLD, *ITEM_KEYS, QUARTER)
        .agg(count_distinct(BASKET).alias("visits"), F.sum("units").alias("units"))
        .join(index_quarters(calendar), QUARTER)
        .withColumn("category_visits", F.sum(visits).over(category_window))
        .withColumns({**features, LABEL: label})
        .select(
            HOUSEHOLD, *ITEM_KEYS, QUARTER, "later_quarters", "visits", *FEATURES, LABEL
        )
    )


def fit_repeat_model(samples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for ``bought_again``, or return ``None`` if a class is missing."""
    if not has_both_labels(samples, LABEL):
        return None
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    regression = LogisticRegression(labelCol=LABEL, regParam=0.001, tol=1e-5)
    return Pipeline(stages=[assembler, regression]).fit(samples)
