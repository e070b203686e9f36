"""Force-directed 2D layout of each category that places close substitutes near each other.

Each scored pair is pulled toward a target distance that decreases with substitution strength.
Non-substitutes repel each other. Repulsion is approximated on a grid, treating the brands in a cell
as a single mass at their centroid, so the row count grows only with the number of pairs and brands.
Each iteration updates all positions at once, with momentum. After an initial phase, updates are
increasingly damped until no brand moves more than the convergence threshold.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    expr,
    floor,
    greatest,
    hypot,
    least,
    lit,
    log,
    rint,
    sqrt,
    when,
    xxhash64,
)

from tillmark.columns import BRAND, BRAND_PAIR_KEYS, CATEGORY, ITEM_KEYS
from tillmark.functions.numeric import as_column, zero_if_null
from tillmark.operators.core.grouping import join_replicated
from tillmark.operators.core.ordering import with_sorted_id
from tillmark.sources.scratch import RollingCheckpoint, materialize

# Target separation of unlinked brands, as a multiple of their category's mean link length. All
# distances use this separation as their unit until the output is rescaled.
_UNLINKED_DISTANCE = 1.5
_CELLS_PER_UNIT = 2
_MOMENTUM = 0.8
# Repulsion ramps up over the first iterations so that brands can move past each other.
_UNTANGLING_PASSES = 8
_FREE_PASSES = 36
_COOLING = 0.9
_SETTLED_MOVE, _PASSES_PER_CHECK = 0.01, 4
_POINT_COLUMNS = ("node", "map", "passes", "x", "y", "move_x", "move_y")


def build_positioning_map(scores: DataFrame, seed: int = 0) -> DataFrame:
    """Compute ``map_x`` and ``map_y`` for each brand with a substitute, using all quarters' scores.

    ``stress`` is the root mean square relative error of the layout distances over all of the
    category's scored pairs; 0 is a perfect fit. Initial positions are hashed from ``seed`` and the
    brand name, and the result is independent of input partitioning.
    """
    pairs = materialize(_compute_edge_lengths(scores))
    category_stats = pairs.groupBy(CATEGORY).agg(
        count_distinct("brand_x").alias("brands"),
        (_UNLINKED_DISTANCE * avg("length")).alias("unit"),
    )
    distinct_brands = pairs.select(CATEGORY, col("brand_x").alias(BRAND)).distinct()
    brands = with_sorted_id(
        join_replicated(distinct_brands, category_stats, [CATEGORY], [BRAND]),
        ITEM_KEYS,
        "node",
    )
    for brand_col, node_col in zip(BRAND_PAIR_KEYS, ("node", "other")):
        endpoints = brands.select(*ITEM_KEYS, "node", "unit").toDF(
            CATEGORY, brand_col, node_col, f"{node_col}_unit"
        )
        pairs = pairs.join(endpoints, [CATEGORY, brand_col])
    length = _quantize(col("length") / col("node_unit")).alias("length")
    # Self-loops have a null length. They only exclude a brand from its own cell's repulsion.
    self_loops = brands.select("node", "node", lit(None))
    links = materialize(pairs.select("node", "other", length).union(self_loops))

    points = _iterate_until_converged(_initialize_positions(brands, seed), links)
    error = _distance("other_x", "other_y") / col("length") - 1
    stress = (
        _join_endpoint_positions(links, points)
        .groupBy("map")
        .agg(sqrt(avg(error**2)).alias("stress"))
    )
    layout = join_replicated(points.join(brands, "node"), stress, ["map"], ["node"])
    coordinates = ((col(axis) * col("unit")).alias(f"map_{axis}") for axis in "xy")
    return layout.select(*ITEM_KEYS, *coordinates, "stress")


def _compute_edge_lengths(scores: DataFrame) -> DataFrame:
    """Compute a symmetric ``length`` per pair: 1 if neither has another substitute, else more."""
    x_total, y_total = (
        F.sum("chi_sq").over(Window.partitionBy(CATEGORY, b)) for b in BRAND_PAIR_KEYS
    )
    return (
        scores.groupBy(CATEGORY, *BRAND_PAIR_KEYS)
        .agg(F.sum("chi_sq").alias("chi_sq"))
        .withColumn("length", 1 - log(col("chi_sq") / sqrt(x_total * y_total)))
    )


def _initialize_positions(brands: DataFrame, seed: int) -> DataFrame:
    """Place brands pseudorandomly, at zero velocity, in a square of one unit of area per brand."""
    random_offsets = (xxhash64(lit(seed), lit(axis), BRAND) / 2.0**64 for axis in "xy")
    positions = (_quantize(offset * sqrt("brands")) for offset in random_offsets)
    initial_state = ("node", xxhash64(CATEGORY), lit(0), *positions, lit(0.0), lit(0.0))
    return brands.select(*initial_state).toDF(*_POINT_COLUMNS)


def _iterate_until_converged(points: DataFrame, links: DataFrame) -> DataFrame:
    checkpoint = RollingCheckpoint()
    for iteration in count(1):
        points = checkpoint.advance(_update_positions(points, links))
        if (
            iteration > _FREE_PASSES
            and iteration % _PASSES_PER_CHECK == 0
            or iteration == 1
        ):
            if points.filter(hypot("move_x", "move_y") > _SETTLED_MOVE).isEmpty():
                return points


def _update_positions(points: DataFrame, links: DataFrame) -> DataFrame:
    """Run one iteration, accelerating each brand by the weighted mean of link and cell forces."""
    sum_columns = ("crowd", "crowd_x", "crowd_y", "weight", "pull_x", "pull_y")
    by_cell = (
        _compute_edge_forces(points, links)
        .unionByName(_aggregate_neighbor_cells(points), allowMissingColumns=True)
        .repartition("node")
        .groupBy(*_POINT_COLUMNS, "cell_x", "cell_y")
        .agg(*(expr(f"coalesce(sum({name}), 0) AS {name}") for name in sum_columns))
    )
    centroid = [expr(f"IF(crowd > 0, crowd_{axis} / crowd, NULL)") for axis in "xy"]
    strength = least(col("passes") / _UNTANGLING_PASSES, lit(1.0)) ** 2
    weight = when(_distance(*centroid) < 1, strength * col("crowd"))
    repulsion = _weighted_displacement(centroid, lit(1.0), weight)
    net_forces = by_cell.groupBy(*_POINT_COLUMNS).agg(
        *(
            F.sum(col(name) + zero_if_null(term)).alias(name)
            for name, term in repulsion.items()
        )
    )
    temperature = f"pow({_COOLING}D, greatest(passes - {_FREE_PASSES}, 0))"
    velocities = [
        _quantize(
            expr(
                f"{_MOMENTUM}D * move_{a} + {temperature} * pull_{a} / greatest(weight, 1e-7)"
            )
        )
        for a in "xy"
    ]
    positions = (col(axis) + velocity for axis, velocity in zip("xy", velocities))
    return net_forces.select(
        "node", "map", col("passes") + 1, *positions, *velocities
    ).toDF(*_POINT_COLUMNS)


def _compute_edge_forces(points: DataFrame, links: DataFrame) -> DataFrame:
    """Compute each link's spring force, weighting short links most.

    The negative ``crowd`` values subtract the linked brand from its cell's totals, so that linked
    brands do not repel each other.
    """
    other = [col("other_x"), col("other_y")]
    length = col("length")
    cell_correction = {"crowd": lit(-1), "crowd_x": -other[0], "crowd_y": -other[1]}
    force_columns = (
        _grid_cell_columns(*other)
        | cell_correction
        | _weighted_displacement(other, length, 1 / length**4)
    )
    return (
        _join_endpoint_positions(links, points)
        .withColumns(force_columns)
        .select(*_POINT_COLUMNS, *force_columns)
    )


def _aggregate_neighbor_cells(points: DataFrame) -> DataFrame:
    """Join each brand to the brand count and coordinate sums of every cell within one unit."""
    cells = points.withColumns(_grid_cell_columns(col("x"), col("y")))
    cell_totals = cells.groupBy("map", "cell_x", "cell_y").agg(
        F.count("*").alias("crowd"),
        F.sum("x").alias("crowd_x"),
        F.sum("y").alias("crowd_y"),
    )
    for axis in "xy":
        neighbor_range = f"sequence(cell_{axis} - {_CELLS_PER_UNIT}, cell_{axis} + {_CELLS_PER_UNIT})"
        cell_totals = cell_totals.selectExpr(
            "*", f"explode({neighbor_range}) AS near_{axis}"
        )
    return cells.toDF(*_POINT_COLUMNS, "near_x", "near_y").join(
        cell_totals, ["map", "near_x", "near_y"]
    )


def _weighted_displacement(
    anchor: list[Column], target_distance: Column, weight: Column
) -> dict[str, Column]:
    """Return the weight and weighted displacement to reach ``target_distance`` from ``anchor``."""
    scale = weight * (target_distance / greatest(_distance(*anchor), lit(1e-9)) - 1)
    displacement = {
        f"pull_{axis}": scale * (col(axis) - coord) for axis, coord in zip("xy", anchor)
    }
    return {
        name: _quantize(value)
        for name, value in ({"weight": weight} | displacement).items()
    }


def _join_endpoint_positions(links: DataFrame, points: DataFrame) -> DataFrame:
    other_positions = points.select("node", "x", "y").toDF(
        "other", "other_x", "other_y"
    )
    return links.join(other_positions, "other").join(points, "node")


def _grid_cell_columns(x: Column, y: Column) -> dict[str, Column]:
    return {"cell_x": floor(x * _CELLS_PER_UNIT), "cell_y": floor(y * _CELLS_PER_UNIT)}


def _distance(x: Column | str, y: Column | str) -> Column:
    return hypot(col("x") - as_column(x), col("y") - as_column(y))


def _quantize(value: Column) -> Column:
    """Round to a multiple of 2**-24 so sums have no rounding error for iterations to amplify."""
    return rint(value * 2.0**24) / 2.0**24
