"""PageRank over the follow graph.

Let M be the transition matrix that distributes `damping` times each account's value evenly over the
accounts it follows. PageRank is then the solution of y = 1 + M y, normalised to sum to one (Gleich,
"PageRank Beyond the Web"). Dangling nodes need no special handling in this formulation.

Accounts are partitioned into blocks, co-located with their edges. One step (a multiplication by M)
is a single shuffle of the messages between blocks, and each Spark job applies M^k by running k
steps. Power iteration needs about 130 steps for nine digits of precision. Extrapolating to the best
linear combination of every few powers of M^k (restarted GMRES) needs about half as many.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedtally.graph.flow import MessagePassing, flow_along
from feedtally.graph.numbering import IndexedGraph
from feedtally.sources.scratch import Scratch, materialize

STEPS_PER_POWER = 4
POWERS_PER_EXTRAPOLATION = 4

# The current residual, followed by the residual after each successive application of M^k.
_RESIDUAL_POWER_COLUMNS = [
    "residual",
    *(f"residual_{i + 1}" for i in range(POWERS_PER_EXTRAPOLATION)),
]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the PageRank `score` per `account`, with relative error at most about `tolerance`."""
    if not 0 < damping < 1:
        raise ValueError("damping must lie strictly between 0 and 1")
    graph = IndexedGraph.of(edges)
    ones = graph.accounts.select("id", F.lit(1.0).alias("value"))
    if ones.isEmpty():
        return graph.accounts.select("account", F.lit(1.0).alias("score"))
    with Scratch(edges.sparkSession) as scratch, flow_along(
        graph, damping
    ) as transition:
        # Unrolled over k steps, the equation becomes y = (1 + M + ... + M^(k-1)) 1 + M^k y.
        constant_term = packed_ones = scratch.table(transition.pack(ones))
        for _ in range(STEPS_PER_POWER - 1):
            constant_term = transition.step(constant_term).union(packed_ones)
        checkpoint = scratch.table(
            transition.unpack(constant_term, ["value"]).toDF("id", "residual")
        )
        state, error = checkpoint.withColumn("value", F.lit(0.0)), math.inf
        while error > tolerance:
            checkpoint, prev_checkpoint = (
                _with_residual_powers(scratch, state, transition),
                checkpoint,
            )
            scratch.release(prev_checkpoint)
            state, error = _extrapolate_state(checkpoint)
        total = state.agg(F.sum("value")).first()[0]
        score = (F.col("value") / total).alias("score")
        return materialize(state.join(graph.accounts, "id").select("account", score))


def _with_residual_powers(
    scratch: Scratch, state: DataFrame, transition: MessagePassing
) -> DataFrame:
    """Add a column per residual power to the state and materialize it as a scratch table."""
    packed_dfs = [scratch.table(transition.pack(state))]
    for prev_name, name in pairwise(_RESIDUAL_POWER_COLUMNS):
        power = packed_dfs[-1].where(F.col("name") == prev_name)
        for _ in range(STEPS_PER_POWER):
            power = transition.step(power)
        packed_dfs.append(scratch.table(power.withColumn("name", F.lit(name))))
    result = scratch.table(
        transition.unpack(
            reduce(DataFrame.union, packed_dfs), ["value", *_RESIDUAL_POWER_COLUMNS]
        )
    )
    scratch.release(*packed_dfs)
    return result


def _extrapolate_state(powers_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the next state and its max residual, which bounds every account's relative error."""
    *basis_columns, power_residual = _RESIDUAL_POWER_COLUMNS
    # Adding a residual power to the value reduces the residual by the corresponding delta.
    deltas = [
        f"({before} - {after})" for before, after in pairwise(_RESIDUAL_POWER_COLUMNS)
    ]
    coefficients = _solve_least_squares(powers_df, deltas, power_residual)
    gmres_residual = f"{power_residual} - {_weighted_sum_sql(deltas, coefficients)}"
    power_l1, power_max, gmres_l1, gmres_max = powers_df.selectExpr(
        *(
            f"{norm}(abs({residual}))"
            for residual in (power_residual, gmres_residual)
            for norm in ("sum", "max")
        )
    ).first()
    # Power iteration always reduces the L1 residual, so falling back to it guarantees convergence.
    if gmres_l1 < power_l1:
        weights, residual, error = 1 + coefficients, gmres_residual, gmres_max
    else:
        weights, residual, error = np.ones_like(coefficients), power_residual, power_max
    value = f"value + {_weighted_sum_sql(basis_columns, weights)}"
    return (
        powers_df.selectExpr("id", f"{value} AS value", f"{residual} AS residual"),
        error,
    )


def _solve_least_squares(
    df: DataFrame, inputs: Sequence[str], target: str
) -> np.ndarray:
    """Return least-squares weights of `inputs` for `target`, collecting only the Gram matrix."""
    columns = [*inputs, target]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    inner_products = df.selectExpr(
        *(f"sum({columns[i]} * {columns[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((len(columns), len(columns)))
    for (i, j), product in zip(pairs, inner_products, strict=True):
        gram[i, j] = gram[j, i] = product
    norms = np.sqrt(gram.diagonal()[:-1])
    norms[norms == 0] = 1
    scaled_gram = gram[:-1, :-1] / np.outer(norms, norms)
    return np.linalg.lstsq(scaled_gram, gram[:-1, -1] / norms, rcond=1e-14)[0] / norms


def _weighted_sum_sql(columns: Sequence[str], weights: np.ndarray) -> str:
    terms = (
        f"{column} * {weight:.17e}"
        for column, weight in zip(columns, weights, strict=True)
    )
    return f"({' + '.join(terms)})"
