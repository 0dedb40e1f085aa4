"""Risk parity weights, with which every member of a list contributes an equal share of its risk.

Covariance is the dot product of two members' return vectors, with off-diagonal entries shrunk.
Given the portfolio's return vector, each member's holding is the root of a quadratic equation.
The unknown is therefore that vector, with one element per day regardless of the member count.
Newton's method solves for it from sums over the members, without building the covariance matrix.
"""

import math
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from quotelake.analytics.series import (
    collect_calendar,
    return_vectors,
    to_matrix,
    normalize_rows,
)
from quotelake.errors import QuoteLakeError
from quotelake.operators.skew import salted_join
from quotelake.operators.tickers import join_members, list_members
from quotelake.runtime.scratch import materialize

SHRINKAGE = 0.9

# Approximate member limit per task; this many take 40 MB per year of history.
MAX_TASK_MEMBERS = 20_000

_KEY_COLUMNS = ["list_id", "ticker"]
_WEIGHTS_SCHEMA = "list_id bigint, ticker string, weight double"
_SOLVER_STATE_SCHEMA = """
    struct<start: array<double>, step: array<double>, value: double, promise: double, done: boolean>
"""
_MAX_STEPS = 200
_NOT_CONVERGED_MESSAGE = f"the risk parity weights did not settle in {_MAX_STEPS} steps"


def risk_parity_weights(
    ticker_lists: DataFrame, bars: DataFrame, max_task_members: int = MAX_TASK_MEMBERS
) -> DataFrame:
    """Compute positive weights that sum to 1 per list, for members that have a return vector.

    All lists are solved in parallel with the same algorithm. A list that fits in one task is solved
    in memory. Larger lists are split into blocks and advance together, one iteration per pass.
    """
    members = list_members(ticker_lists)
    block_counts = members.groupBy("list_id").agg(
        F.ceil(F.count("*") / max_task_members).alias("blocks")
    )
    large_lists = materialize(block_counts.where("blocks > 1"), "long-lists")
    if large_lists.isEmpty():
        return _solve_in_tasks(join_members(members, return_vectors(bars)))
    tagged_members = salted_join(members, large_lists, ["list_id"], ["ticker"], "left")
    member_vectors = materialize(
        join_members(tagged_members, return_vectors(bars)), "members"
    )
    large_list_weights = _solve_distributed(member_vectors.where("blocks IS NOT NULL"))
    return _solve_in_tasks(member_vectors.where("blocks IS NULL")).unionByName(
        large_list_weights
    )


class _NewtonSolver(NamedTuple):
    """Newton's method on the convex dual, whose optimum is the portfolio's return vector.

    ``trial`` is the next point to evaluate, or the optimum once ``done`` is true. ``promise`` is
    the predicted decrease in the objective for ``step``, used by the backtracking line search.
    """

    start: np.ndarray
    step: np.ndarray
    value: float = math.inf
    promise: float = 0.0
    done: bool = False

    @property
    def trial(self) -> np.ndarray:
        return np.add(self.start, self.step)

    def advance(self, member_sums: np.ndarray) -> Self:
        """Accept ``trial`` and compute the next step, or halve the step on insufficient decrease."""
        trial, dim = self.trial, len(self.start)
        objective, portfolio, hessian_term = np.split(member_sums, [1, 1 + dim])
        objective = trial @ trial / 2 + objective[0] / SHRINKAGE
        gradient = trial - portfolio
        # A step with a small predicted decrease is safe, and rounding error may hide its gain.
        if self.promise > 1e-2 and objective > self.value - self.promise / 4:
            return self._replace(step=np.divide(self.step, 2), promise=self.promise / 2)
        step = -np.linalg.solve(
            np.eye(dim) + SHRINKAGE * hessian_term.reshape(dim, dim), gradient
        )
        return self._make(
            (trial, step, objective, -gradient @ step, -gradient @ step < 1e-14)
        )


def _solve_in_tasks(members: DataFrame) -> DataFrame:
    def solve_list(group: pa.Table) -> pa.Table:
        vectors = to_matrix(group)
        if len(vectors) < vectors.shape[1]:
            # With fewer members than days, QR reduces the dimension and preserves dot products.
            vectors = np.linalg.qr(vectors.T, mode="r").T
        unit_vectors = normalize_rows(vectors)
        solver = _NewtonSolver(*np.zeros((2, vectors.shape[1])))
        for _ in range(_MAX_STEPS):
            if (
                solver := solver.advance(_member_sums(unit_vectors, solver.trial))
            ).done:
                weights = _unnormalized_weights(vectors, solver.trial)
                return group.select(_KEY_COLUMNS).append_column(
                    "weight", [weights / weights.sum()]
                )
        raise QuoteLakeError(_NOT_CONVERGED_MESSAGE)

    return members.groupBy("list_id").applyInArrow(solve_list, _WEIGHTS_SCHEMA)


def _solve_distributed(members: DataFrame) -> DataFrame:
    """Solve across tasks, keeping one state row per list and advancing unconverged lists together."""
    calendar = collect_calendar(members)
    blocks = members.withColumn("block", F.pmod(F.xxhash64("ticker"), "blocks"))
    blocks = blocks.groupBy("list_id", "block")

    def cogroup_with_blocks(states: DataFrame) -> PandasCogroupedOps:
        replicated = states.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        )
        return blocks.cogroup(replicated.groupBy("list_id", "block"))

    def load_solver(state: pa.Table) -> _NewtonSolver:
        return _NewtonSolver(**state["search"][0].as_py())

    def compute_partial_sums(block: pa.Table, state: pa.Table) -> pa.Table:
        sums = []
        if len(block) and len(state):
            sums = [
                _member_sums(
                    normalize_rows(to_matrix(block, calendar)), load_solver(state).trial
                )
            ]
        sums = pa.array(sums, pa.list_(pa.float64()))
        return state.drop_columns("block")[: len(sums)].append_column("sums", sums)

    def advance_solver(partial_sums: pa.Table) -> pa.Table:
        solver = load_solver(partial_sums).advance(
            partial_sums["sums"].to_numpy().sum()
        )
        new_state = pa.array([solver._asdict()], partial_sums["search"].type)
        return partial_sums.select(["list_id", "blocks"])[:1].append_column(
            "search", new_state
        )

    def compute_weights(block: pa.Table, state: pa.Table) -> pa.Table:
        weights = _unnormalized_weights(
            to_matrix(block, calendar), load_solver(state).trial
        )
        return block.select(_KEY_COLUMNS).append_column("weight", [weights])

    zeros = f"array_repeat(0D, {len(calendar)})"
    initial_state = f"CAST(struct({zeros}, {zeros}, double('inf'), 0D, false) AS {_SOLVER_STATE_SCHEMA}) AS search"
    lists = members.select("list_id", "blocks").distinct()
    states = materialize(lists.selectExpr("*", initial_state), "searches")
    state_schema = f"list_id long, blocks long, search {_SOLVER_STATE_SCHEMA}"
    for _ in range(_MAX_STEPS):
        if (unconverged := states.where("NOT search.done")).isEmpty():
            weights = materialize(
                cogroup_with_blocks(states).applyInArrow(
                    compute_weights, _WEIGHTS_SCHEMA
                ),
                "amounts",
            )
            totals = weights.groupBy("list_id").agg(F.sum("weight").alias("total"))
            with_totals = salted_join(weights, totals, ["list_id"], ["ticker"])
            return with_totals.selectExpr(*_KEY_COLUMNS, "weight / total AS weight")
        partial_sums = cogroup_with_blocks(unconverged).applyInArrow(
            compute_partial_sums, f"{state_schema}, sums array<double>"
        )
        updated_states = partial_sums.groupBy("list_id").applyInArrow(
            advance_solver, state_schema
        )
        states = materialize(
            updated_states.union(states.where("search.done")), "searches"
        )
    raise QuoteLakeError(_NOT_CONVERGED_MESSAGE)


def _holdings(exposure: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return ``v > 0`` solving ``v * (exposure + (1 - SHRINKAGE) * v) = 1``, and ``-dv/dexposure``."""
    diagonal_weight = 1 - SHRINKAGE
    sqrt_discriminant = np.sqrt(exposure**2 + 4 * diagonal_weight)
    stable_sum = sqrt_discriminant + np.abs(exposure)
    holdings = np.where(
        exposure >= 0, 2 / stable_sum, stable_sum / (2 * diagonal_weight)
    )
    return holdings, holdings / sqrt_discriminant


def _unnormalized_weights(vectors: np.ndarray, portfolio: np.ndarray) -> np.ndarray:
    """Return the members' weights before they are normalized to sum to 1."""
    norms = np.linalg.norm(vectors, axis=1)
    return _holdings(SHRINKAGE * (vectors @ portfolio) / norms)[0] / norms


def _member_sums(unit_vectors: np.ndarray, portfolio: np.ndarray) -> np.ndarray:
    """Pack the members' contributions to the objective, gradient and Hessian into one array."""
    exposure = SHRINKAGE * (unit_vectors @ portfolio)
    holdings, slopes = _holdings(exposure)
    objective_terms = (
        np.log(holdings) - (1 - SHRINKAGE) / 2 * holdings**2 - exposure * holdings
    )
    return np.concatenate(
        [
            [objective_terms.sum()],
            holdings @ unit_vectors,
            ((unit_vectors.T * slopes) @ unit_vectors).ravel(),
        ]
    )
