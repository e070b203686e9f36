"""Count pairwise co-occurrences of set members with bounded work per row."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    when,
)

from tillmark.operators.core.ordering import with_position
from tillmark.sources.scratch import materialize

TILE_SIZE = 32


def count_co_occurrences(
    df: DataFrame, members_col: str, by: Sequence[str], pair_cols: Sequence[str]
) -> DataFrame:
    """Return partial co-occurrence counts with columns ``by``, the two ``pair_cols`` and ``sets``.

    ``members_col`` must be a sorted, deduplicated array; the smaller member comes first in each
    pair. A pair can appear in several rows, so callers must sum ``sets``, which Spark
    pre-aggregates before the shuffle.

    To avoid a self-join, each set is split into tiles of ``TILE_SIZE`` members, and tile pairs are
    shuffled by content. This distributes very large sets across tasks and merges identical small
    sets so they are exploded only once.
    """
    set_size = size(members_col)
    step = lit(TILE_SIZE)
    row_tile = F.slice(members_col, "_row", step)
    column_tile = F.slice(members_col, "_column", step)
    tiles = (
        df.filter(set_size > 1)
        .select(
            *by, members_col, explode(sequence(lit(1), set_size, step)).alias("_row")
        )
        .withColumn("_column", explode(sequence("_row", set_size, step)))
        .groupBy(
            *by,
            row_tile.alias("_tile"),
            when(col("_column") > col("_row"), column_tile).alias("_later_tile"),
        )
        .agg(count("*").alias("sets"))
    )
    return _explode_tile_pairs(tiles, by, pair_cols)


def count_co_occurrences_from_rows(
    df: DataFrame, group_col: str, member_col: str, pair_cols: Sequence[str]
) -> DataFrame:
    """Like ``count_co_occurrences``, for sets too large to fit in one row.

    ``df`` must contain distinct group-member rows. A distributed sort splits each group into tiles,
    and each tile is joined to the later tiles in its group.
    """
    ranked_df = with_position(
        df.select(group_col, member_col), [member_col], [group_col]
    ).filter("group_size > 1")
    tile_indices = {
        name: floor((col(position_col) - 1) / TILE_SIZE)
        for name, position_col in (("_row", "position"), ("_last", "group_size"))
    }
    tile_groups = ranked_df.withColumns(tile_indices).groupBy(group_col, *tile_indices)
    tiles = materialize(
        tile_groups.agg(sort_array(collect_list(member_col)).alias("_tile"))
    )
    left_tiles = tiles.withColumn("_column", explode(sequence("_row", "_last")))
    right_tiles = tiles.select(group_col, "_row", "_tile").toDF(
        group_col, "_column", "_later_tile"
    )
    tile_pairs = left_tiles.filter("_column > _row").join(
        right_tiles, [group_col, "_column"]
    )
    pair_groups = tile_pairs.unionByName(tiles, allowMissingColumns=True).groupBy(
        "_tile", "_later_tile"
    )
    return _explode_tile_pairs(pair_groups.agg(count("*").alias("sets")), (), pair_cols)


def _explode_tile_pairs(
    tiles: DataFrame, by: Sequence[str], pair_cols: Sequence[str]
) -> DataFrame:
    left_col, right_col = pair_cols
    right_members = coalesce(
        "_later_tile", F.slice("_tile", col("_index") + 2, TILE_SIZE)
    )
    return tiles.select("*", posexplode("_tile").alias("_index", left_col)).select(
        *by, left_col, explode(right_members).alias(right_col), "sets"
    )
