"""Segment households by brand loyalty using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, avg, col, count, count_if, lit

from tillmark.columns import HOUSEHOLD, SLICE_KEYS
from tillmark.functions.numeric import safe_divide
from tillmark.sources.scratch import materialize

LOYALTY_FEATURES = ("exclusive_rate", "top_brand_share", "repeat_share")

_MAX_RESTARTS = 10


def compute_loyalty_features(summary: DataFrame) -> DataFrame:
    """Compute each household's single-brand rate, top-brand spend share and repeat share."""
    return (
        summary.groupBy(*SLICE_KEYS, HOUSEHOLD)
        .agg(
            count("*").alias("brands"),
            count_if(col("hh_upc_visits") >= 2).alias("repeated"),
            F.max("hh_upc_spend").alias("top_spend"),
            F.sum("hh_upc_spend").alias("spend"),
        )
        .groupBy(HOUSEHOLD)
        .agg(
            safe_divide(count_if(col("brands") == 1), count("*")).alias(
                "exclusive_rate"
            ),
            safe_divide(F.sum("top_spend"), F.sum("spend")).alias("top_brand_share"),
            safe_divide(F.sum("repeated"), F.sum("brands")).alias("repeat_share"),
        )
    )


def segment_households(
    features_df: DataFrame, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Run k-means on the unscaled features and add ``segment``, where 0 is the most loyal."""
    assembler = VectorAssembler(inputCols=list(LOYALTY_FEATURES), outputCol="features")
    vectors_df = materialize(assembler.transform(features_df))
    if vectors_df.isEmpty():
        return features_df.withColumn("segment", lit(0))
    model = _fit_with_restarts(vectors_df, segments, seed)
    loyalty = [float(center.sum()) for center in model.clusterCenters()]
    ranked_clusters = sorted(range(len(loyalty)), key=lambda cluster: -loyalty[cluster])
    segment = array_position(lit(ranked_clusters), col("prediction")) - 1
    return model.transform(vectors_df).select(
        *features_df.columns, segment.cast("int").alias("segment")
    )


def segment_centers(segmented_df: DataFrame) -> DataFrame:
    """Return the household count and mean loyalty features for each segment."""
    means = [avg(feature).alias(feature) for feature in LOYALTY_FEATURES]
    return segmented_df.groupBy("segment").agg(count("*").alias("households"), *means)


def _fit_with_restarts(vectors_df: DataFrame, segments: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed if a cluster that could be populated is empty."""
    # The default block solver fails when there are fewer distinct points than segments.
    k_means = KMeans(k=segments, maxIter=200, solver="row")
    for attempt in range(_MAX_RESTARTS):
        model = k_means.setSeed(seed + attempt).fit(vectors_df)
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        if (
            num_nonempty == segments
            or num_nonempty == vectors_df.select(*LOYALTY_FEATURES).distinct().count()
        ):
            break
    return model
