"""Compute the probability that a Markov chain eventually reaches its goal from each state.

States are eliminated in passes. Each pass hashes the states into random blocks of bounded size and selects those with
no neighbour in an earlier block, so selected states are connected only within a block. A task computes each block's
exit probabilities, and joins redirect the transitions of the remaining states to those exits. Once no states remain,
back substitution yields every probability. The result is exact, even for cycles with very low exit probabilities.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.workspace import materialize

BLOCK_STATES = 400
# A pass eliminates at least one block, and a fixed fraction of a sparse chain. Only huge, dense chains need more.
MAX_PASSES = 100


def compute_absorption_probabilities(
    moves: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Return each ``state`` with its ``moves_out`` and its probability (``chance``) of reaching the goal.

    ``moves`` holds transition counts: ``moves`` observed from ``state`` to ``next_state``, of which ``goals`` reached
    the goal. A null ``next_state`` exits the chain. Cycles are supported. Every state needs a row, even with zero moves.
    """
    moves = materialize(moves)
    chain_df = moves.selectExpr(
        "state", "next_state", "double(moves) as weight", "double(goals) as goal"
    )
    eliminated: list[DataFrame] = []
    while states := chain_df.select("state").distinct().count():
        if len(eliminated) == MAX_PASSES:
            raise RuntimeError(
                f"{states} states of the chain are left after {MAX_PASSES} passes"
            )
        exits_df = materialize(
            _compute_exit_probabilities(
                chain_df, math.ceil(states / block_size), seed=len(eliminated)
            )
        )
        eliminated.append(exits_df)
        chain_df = materialize(
            _eliminate_states(chain_df.join(exits_df, "state", "left_anti"), exits_df)
        )

    solved_df = chain_df
    for exits_df in reversed(eliminated):
        solved_df = solved_df.unionByName(
            materialize(_eliminate_states(exits_df, solved_df))
        )
    states = moves.groupBy("state").agg(F.sum("moves").alias("moves_out"))
    return states.join(solved_df, "state").selectExpr(
        "state", "moves_out", "least(goal, 1) as chance"
    )


def _eliminate_states(chain_df: DataFrame, exits_df: DataFrame) -> DataFrame:
    """Redirect transitions into each state of ``exits_df`` to that state's exits, whose weights must sum to 1."""
    joined_df = chain_df.join(
        exits_df.toDF("next_state", "then", "share", "goal_share"), "next_state", "left"
    )
    return joined_df.groupBy(
        "state", F.expr("if(share is null, next_state, then) as next_state")
    ).agg(
        F.expr("sum(weight * coalesce(share, 1)) as weight"),
        F.expr("sum(goal + weight * coalesce(goal_share, 0)) as goal"),
    )


def _compute_exit_probabilities(
    chain_df: DataFrame, blocks: int, seed: int
) -> DataFrame:
    """Select the states to eliminate and return, for each, the distribution of the first unselected state reached."""

    def block_id(state_col: str) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), state_col), F.lit(blocks))

    edges_df = chain_df.selectExpr(
        "stack(2, state, next_state, next_state, state) as (state, other)"
    ).dropna(subset="state")
    min_block_df = edges_df.groupBy("state").agg(
        F.min(F.when(F.isnotnull("other"), block_id("other"))).alias("earliest")
    )
    selected_df = materialize(
        min_block_df.where(
            F.isnull("earliest") | (F.col("earliest") >= block_id("state"))
        ).select("state")
    )
    targets_df = selected_df.selectExpr("state as next_state", "state as inside")
    outgoing_df = chain_df.join(selected_df, "state").join(
        targets_df, "next_state", "left"
    )
    weights_df = materialize(
        outgoing_df.groupBy("state", "inside").agg(F.sum("weight").alias("weight"))
    )

    exits_df = outgoing_df.where("inside is null and weight > 0").join(
        weights_df.where("inside is null").selectExpr("state", "weight as total"),
        "state",
    )
    normalized_df = exits_df.selectExpr(
        "state", "next_state", "weight / total as weight", "goal / total as goal"
    )
    return _eliminate_states(
        _compute_last_state_probabilities(weights_df, block_id("state")).withColumn(
            "goal", F.lit(0.0)
        ),
        normalized_df,
    )


def _compute_last_state_probabilities(
    weights_df: DataFrame, block_id: Column
) -> DataFrame:
    """Return each state's probability of exiting its block via ``next_state``, where null means never exiting."""

    def solve_block(edges: pd.DataFrame) -> pd.DataFrame:
        states = pd.Index(edges["state"].unique())
        n = len(states)
        source = states.get_indexer(edges["state"])
        target = states.get_indexer(edges["inside"])
        # Transition matrix columns: one per state, one per state's exit, and a sink for paths that never exit.
        matrix = np.zeros((n, 2 * n + 1))
        matrix[source, np.where(target < 0, n + source, target)] = edges["weight"]
        # Removing the self-loop and renormalizing avoids subtraction, so small exit probabilities stay precise.
        for state in range(n):
            matrix[state, state] = 0
            matrix[state, -1] += not matrix[state].any()
            matrix[state] /= matrix[state].sum()
            predecessors = np.flatnonzero(matrix[:, state])
            matrix[predecessors] += np.outer(matrix[predecessors, state], matrix[state])
            matrix[predecessors, state] = 0
        start, last = np.nonzero(matrix[:, n:])
        labels = np.array([*states, None], object)
        return pd.DataFrame(
            {
                "state": labels[start],
                "next_state": labels[last],
                "weight": matrix[start, n + last],
            }
        )

    schema = weights_df.withColumnRenamed("inside", "next_state").schema
    return (
        weights_df.withColumn("block", block_id)
        .groupBy("block")
        .applyInPandas(solve_block, schema)
    )
