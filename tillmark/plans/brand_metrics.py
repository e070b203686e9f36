"""Jobs that compute all purchase metrics and join them by brand and quarter."""

import logging
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, collect_set, xxhash64

from tillmark.columns import QUARTER
from tillmark.operators.purchases.baskets import PURCHASE_COLUMNS, filter_valid_lines
from tillmark.plans import tables
from tillmark.plans.inputs import Inputs
from tillmark.plans.stages import METRIC_TABLES, Stages
from tillmark.sources.changes import (
    UNCHANGED,
    compare_digests,
    compute_content_digests,
    invalidate_changed_digests,
)
from tillmark.sources.files import Folder
from tillmark.sources.scratch import clears_scratch, materialize
from tillmark.sources.warehouse import Warehouse, read_published

logger = logging.getLogger(__name__)

_DIGESTS_TABLE = "input_digests"


@clears_scratch
def brand_metrics_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
    quarters: Sequence[str] = (),
    run_id: str | None = None,
) -> DataFrame:
    """Publish loyalty, repeat rate, exposure and substitution metrics, joined by brand and quarter.

    Each table is tagged with a fingerprint of its source files and queries, or with ``run_id`` if
    given. A rerun skips tables whose tag is current and builds the rest, so it resumes after an
    interruption and rebuilds everything if an input has changed.
    """
    inputs = Inputs(spark, input_dir, quarters=quarters)
    return Stages(inputs, Warehouse(spark, output_dir, prefix), run_id).brand_metrics()


@clears_scratch
def brand_metrics_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "",
) -> DataFrame:
    """Incrementally refresh all metric tables, rebuilding only quarters whose inputs changed.

    A single scan compares each quarter's valid lines, in-scope brands and requested slices with the
    ``input_digests`` from the last refresh. This detects late-arriving, updated and deleted rows,
    but ignores file compaction. Quarters removed from the input are emptied, and unchanged
    partitions are not rewritten. The first refresh, or a missing table, triggers a full build. The
    digests do not track writes by other jobs, so this job must be the only writer of these tables.

    Publishes the comparison as ``input_changes`` and returns ``brand_metrics`` with a ``refreshed``
    flag. An interrupted refresh resumes from the incomplete table, regardless of the source type.
    """
    inputs = Inputs(spark, input_dir)
    warehouse = Warehouse(spark, output_dir, prefix)
    current_digests = materialize(_compute_quarter_digests(inputs))
    all_tables_exist = all(map(warehouse.has, (_DIGESTS_TABLE, *METRIC_TABLES)))
    previous_digests = warehouse.read(_DIGESTS_TABLE) if all_tables_exist else None
    changes = warehouse.replace(
        "input_changes", compare_digests(current_digests, previous_digests, [QUARTER])
    )
    stale_quarters = (
        changes.filter(col("change") != UNCHANGED).agg(collect_set(QUARTER)).first()[0]
    )
    logger.info("quarters to rebuild: %s", sorted(stale_quarters))
    if stale_quarters or not all_tables_exist:
        if all_tables_exist:
            warehouse.replace(
                _DIGESTS_TABLE,
                invalidate_changed_digests(current_digests, changes, [QUARTER]),
            )
            inputs = replace(inputs, quarters=stale_quarters)
        else:
            warehouse.drop(_DIGESTS_TABLE)
        content_hash = current_digests.agg(
            bit_xor(xxhash64(*current_digests.columns))
        ).first()[0]
        Stages(inputs, warehouse, run_id=f"contents {content_hash}").brand_metrics()
        warehouse.replace(_DIGESTS_TABLE, current_digests)
    refreshed = col(QUARTER).isin(stale_quarters).cast("int")
    return (
        warehouse.stored(tables.BRAND_METRICS)
        .read_files()
        .withColumn("refreshed", refreshed)
    )


def changed_quarters(
    spark: SparkSession, input_dir: str, *, digests_path: str | None = None
) -> DataFrame:
    """Preview a refresh by classifying each quarter as added, changed, removed or unchanged.

    ``digests_path`` points to the ``input_digests`` table written by ``brand_metrics_refresh``. If
    it is omitted, there is no baseline and every quarter is reported as added.
    """
    previous_digests = (
        None if digests_path is None else read_published(Folder(spark, digests_path))
    )
    return compare_digests(
        _compute_quarter_digests(Inputs(spark, input_dir)), previous_digests, [QUARTER]
    )


def _compute_quarter_digests(inputs: Inputs) -> DataFrame:
    """Compute per-quarter digests of exactly the input data that the metrics depend on."""
    input_tables = {
        "purchase_lines": filter_valid_lines(inputs.lines(PURCHASE_COLUMNS)),
        "brand_universe": inputs.table("brand_universe").dropna().distinct(),
        "requested_slices": inputs.grid(),
    }
    return compute_content_digests(input_tables, [QUARTER])
