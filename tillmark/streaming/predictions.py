"""Top brands per model, maintained incrementally from a stream of scoring runs."""

from pyspark.sql import DataFrame

from tillmark.columns import BRAND, CATEGORY, MODEL, ROW_ID
from tillmark.functions.predicates import all_not_null
from tillmark.operators.growth.predictions import (
    get_latest_predictions,
    get_top_predictions,
)
from tillmark.sources.files import Folder
from tillmark.sources.scratch import materialize
from tillmark.streaming.live_table import BUCKET, LiveTotals

_CANDIDATE_KEY = (MODEL, CATEGORY, BRAND, ROW_ID)


class LiveLeaders(LiveTotals):
    """The top ``count`` eligible brands per model and category, ranked by latest prediction.

    Every candidate's prediction is stored, so the next brand moves up when a top brand's score drops.
    The global top N is always a subset of the combined per-bucket top N rows.
    """

    columns = (
        "model_name string, category string, leader_rank int, row_id bigint, brand string, "
        "prediction double"
    )
    divide_by = (MODEL,)
    unit = (ROW_ID,)

    def __init__(
        self, folder: Folder, eligible: DataFrame, count: int = 10, **options: object
    ):
        super().__init__(folder, **options)
        self.eligible = eligible
        self.count = count

    def track(self, stream_df: DataFrame) -> DataFrame:
        brands_df = self.eligible.filter(all_not_null(CATEGORY)).select(
            ROW_ID, CATEGORY, BRAND
        )
        return stream_df.join(materialize(brands_df), ROW_ID)

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return get_latest_predictions(batch_df, _CANDIDATE_KEY)

    def derive(self, facts_df: DataFrame) -> DataFrame:
        latest_df = get_latest_predictions(facts_df, [*_CANDIDATE_KEY, BUCKET])
        return get_top_predictions(latest_df, self.count, by=[BUCKET])

    def total(self, partials_df: DataFrame) -> DataFrame:
        return get_top_predictions(partials_df, self.count)
