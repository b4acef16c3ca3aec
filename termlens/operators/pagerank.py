"""Iterative PageRank on an undirected, weighted graph, using DataFrames."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from termlens.sources.scratch import materialize, materialize_and_measure, release

DAMPING = 0.85
MAX_STEPS = 200


class ConvergenceError(RuntimeError):
    """Raised when an algorithm does not converge within its iteration limit."""


def solve_pagerank(
    nodes: DataFrame,
    key: Sequence[str],
    propagate: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve ``c = 0.15 + 0.85 * inflow(c)`` and return each node's ``centrality``.

    Iteration stops once no residual exceeds ``tolerance`` times the constant term, which bounds
    each value's relative error by ``tolerance``. The graph is undirected, so its eigenvalues are
    real and Chebyshev acceleration (Golub and Varga, 1961) needs about a third as many steps as
    plain power iteration.

    Args:
        nodes: The ``key`` and the positive ``strength`` (weighted degree) of every node.
        key: The columns that identify a node.
        propagate: Maps each node's ``share`` (rank per unit of weight) to rows of ``key`` and
            ``inflow``, which are then summed per node. This avoids an explicit edge list.
        tolerance: The maximum relative error.
    """
    rank = col("centrality")
    previous = col("previous")
    omega = col("boost")
    initial_values = dict.fromkeys(["centrality", "previous", "boost"], lit(1.0))
    share = (rank / col("strength")).alias("share")
    agg_exprs = [
        F.sum(name).alias(name) for name in ("inflow", "strength", *initial_values)
    ]
    target = 1 - DAMPING + DAMPING * col("inflow")
    # The Chebyshev weight is a column, not a literal, so all iterations reuse the generated code.
    update_exprs = [
        (previous + omega * (target - previous)).alias("centrality"),
        rank.alias("previous"),
        (1 / (1 - DAMPING**2 * omega / 4)).alias("boost"),
        target.alias("target"),
    ]
    residual = F.max(F.abs(col("target") - previous))

    state = materialize(nodes.select(*key, "strength").withColumns(initial_values))
    for _ in range(MAX_STEPS):
        inflows = propagate(state.select(*key, share)).select(*key, "inflow")
        summed = (
            state.unionByName(inflows, allowMissingColumns=True)
            .groupBy(*key)
            .agg(*agg_exprs)
        )
        previous_state = state
        state, metrics = materialize_and_measure(
            summed.select(*key, "strength", *update_exprs), residual=residual
        )
        release(previous_state)
        if (metrics["residual"] or 0) <= tolerance * (1 - DAMPING):
            return state.select(*key, col("target").alias("centrality"))
    raise ConvergenceError(f"PageRank did not settle in {MAX_STEPS} steps")
