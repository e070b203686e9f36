"""Joins and aggregations for large groups, and grouped-map pandas functions for bounded ones."""

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, struct, xxhash64
from pyspark.sql.types import StructType

from tillmark.sources.scratch import materialize

_REPLICATED_JOIN_SALTS = 32


def join_group_values(
    rows: DataFrame, values: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Left join ``values``, which has one row per ``by`` group, using null-safe key equality.

    Without ``by``, the single row is attached as a scalar subquery and ``rows`` is not shuffled.
    """
    value_cols = [name for name in values.columns if name not in by]
    if not by:
        values_struct = values.select(struct(*value_cols)).scalar()
        return rows.withColumn("_values", values_struct).select(
            *rows.columns, "_values.*"
        )
    lookup_df = values.withColumnsRenamed({name: f"_{name}_key" for name in by})
    join_condition = [col(name).eqNullSafe(col(f"_{name}_key")) for name in by]
    return rows.join(lookup_df, join_condition, "left").select(
        *rows.columns, *value_cols
    )


def join_salted(
    rows: DataFrame,
    values: DataFrame,
    by: Sequence[str],
    salt_cols: Sequence[str],
    merge: bool = False,
) -> DataFrame:
    """Like ``join_group_values``, but salted to handle skewed join keys in ``rows``.

    Rows are salted by a hash of ``salt_cols``. Values are looked up once per distinct key and salt,
    then joined back, so large groups are split across tasks and small groups are not needlessly
    replicated. ``rows`` is scanned twice, the second time only for ``by`` and ``salt_cols``.

    Set ``merge`` to force sort-merge joins and prevent broadcasts, regardless of size estimates.
    """
    num_salts = get_shuffle_partitions(rows)
    salted_df = rows.withColumn("_salt", pmod(xxhash64(*salt_cols), lit(num_salts)))
    salted_keys = salted_df.select(*by, "_salt").distinct()
    lookup_df = join_group_values(
        salted_keys, values.hint("merge") if merge else values, by
    )
    return join_group_values(
        salted_df, lookup_df.hint("merge") if merge else lookup_df, [*by, "_salt"]
    ).drop("_salt")


def join_replicated(
    rows: DataFrame, values: DataFrame, by: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join on a few heavily repeated keys, salting ``rows`` by a hash of ``salt_cols``.

    Each row of ``values`` is replicated for every salt, so a group is distributed across tasks even
    when the replicated side is too large to broadcast.
    """
    salted_df = rows.withColumn(
        "_salt", pmod(F.hash(*salt_cols), lit(_REPLICATED_JOIN_SALTS))
    )
    replicated_df = values.withColumn(
        "_salt", explode(sequence(lit(0), lit(_REPLICATED_JOIN_SALTS - 1)))
    )
    value_cols = [name for name in values.columns if name not in by]
    return salted_df.join(replicated_df, [*by, "_salt"]).select(
        *rows.columns, *value_cols
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_aggregates(
    rows: DataFrame, by: Sequence[str] = (), **aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's ``by`` group, or over all rows.

    Unlike a window, this never shuffles a whole group into one task. Per-group values are
    materialized first, so Spark knows their size and can join them without shuffling ``rows``.
    """
    values = rows.groupBy(*by).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return join_group_values(rows, materialize(values) if by else values, by)


def apply_per_group(
    rows: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame], pd.DataFrame],
    output_ddl: str,
) -> DataFrame:
    """Apply the pandas function ``func`` to each group. The caller must bound the group size.

    The result has the ``by`` columns plus the columns of ``func``'s output in ``output_ddl``.
    """
    schema = _result_schema(rows, by, output_ddl)

    def process_group(key: tuple, group_pdf: pd.DataFrame) -> pd.DataFrame:
        return func(group_pdf).assign(**dict(zip(by, key)))[schema.names]

    return _repartition_and_group(rows, by).applyInPandas(process_group, schema)


def apply_per_cogroup(
    rows: DataFrame,
    context: DataFrame,
    by: Sequence[str],
    func: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    output_ddl: str,
) -> DataFrame:
    """Like ``apply_per_group``, but ``func`` also receives any matching ``context`` rows."""
    schema = _result_schema(rows, by, output_ddl)

    def process_group(
        key: tuple, group_pdf: pd.DataFrame, context_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        if group_pdf.empty:
            return pd.DataFrame()
        return func(group_pdf, context_pdf).assign(**dict(zip(by, key)))[schema.names]

    groups = _repartition_and_group(rows, by).cogroup(
        _repartition_and_group(context.toDF(*context.columns), by)
    )
    return groups.applyInPandas(process_group, schema)


def factorize_names(*columns: pd.Series) -> tuple[np.ndarray, ...]:
    """Return the distinct names in code point order, then each column encoded as indices into them.

    ``pd.factorize`` is unsuitable because it ignores everything after a NUL character.
    """
    names = sorted(set().union(*columns))
    code_by_name = {name: code for code, name in enumerate(names)}
    codes = (np.fromiter(map(code_by_name.get, column), "int64") for column in columns)
    return np.array(names, dtype=object), *codes


def _result_schema(rows: DataFrame, by: Sequence[str], output_ddl: str) -> StructType:
    return StructType([*rows.select(*by).schema, *StructType.fromDDL(output_ddl)])


def _repartition_and_group(rows: DataFrame, by: Sequence[str]) -> GroupedData:
    """Group rows using all shuffle partitions.

    Spark would otherwise coalesce partitions by size, but these rows are few and compute-intensive.
    """
    return rows.repartition(get_shuffle_partitions(rows), *by).groupBy(*by)
