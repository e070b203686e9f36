"""Solve for the steady state of a damped, PageRank-style flow on a graph of any size.

Each iteration propagates node values along edges, so its row count scales only with the edge count.
Plain power iteration would shrink the error by a factor of ``damping`` each time. Chebyshev
acceleration, which also uses the second-to-last iterate, needs under a third as many iterations at
a damping factor of 0.85.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when

from tillmark.sources.scratch import RollingCheckpoint, materialize

_CHECKPOINT_INTERVAL = 8


def solve_steady_state_flow(
    edges: DataFrame, nodes: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Return ``(node, value)``, where value = ``inflow`` + ``damping`` * total incoming edge flow.

    ``nodes`` has a positive ``inflow`` for each ``node``. ``edges`` has the ``share`` of its value
    that a ``source`` sends to a ``target``. Shares must be derived from symmetric weights, as in an
    undirected graph. Iteration stops when the maximum relative change is at most ``tolerance``.
    """
    self_loops = nodes.selectExpr(
        "node AS source", "node AS target", "0D AS share", "inflow"
    )
    transitions = materialize(edges.unionByName(self_loops, allowMissingColumns=True))
    state = nodes.selectExpr(
        "node AS source", f"inflow / {1 - damping} AS value", "0D AS before"
    )
    checkpoint = RollingCheckpoint()
    weights = _chebyshev_weights(damping)
    deltas = [float("inf")]
    while deltas[-1] > tolerance:
        for weight in islice(weights, _CHECKPOINT_INTERVAL):
            state = _run_iteration(state, transitions, damping, weight)
        state = checkpoint.advance(state)
        delta = F.abs(col("value") - col("before")) / (F.abs("value") + F.abs("before"))
        deltas.append(2 * (state.agg(F.max(delta)).first()[0] or 0))
        if len(deltas) > 8 and deltas[-1] >= deltas[-8]:
            raise ValueError(
                "the flow does not settle; are the shares those of symmetric weights?"
            )
    return state.select(col("source").alias("node"), "value")


def _run_iteration(
    state: DataFrame, transitions: DataFrame, damping: float, weight: float
) -> DataFrame:
    """Run one Chebyshev iteration. Self-loops carry each node's inflow and last two values."""
    is_self_loop = isnotnull("inflow")
    propagated_df = (
        transitions.join(state, "source")
        .groupBy(col("target").alias("source"))
        .agg(
            (F.max("inflow") + damping * F.sum(col("share") * col("value"))).alias(
                "plain"
            ),
            *(
                F.max(when(is_self_loop, col(name))).alias(name)
                for name in ("value", "before")
            ),
        )
    )
    next_value = col("before") + weight * (col("plain") - col("before"))
    return propagated_df.select(
        "source", next_value.alias("value"), col("value").alias("before")
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - damping**2 * weight / 4)
        yield weight
