"""Absorbing Markov chains estimated from paths that end in a conversion (`win`) or a drop-off.

Conversion probabilities satisfy one linear equation per state, solved by block Jacobi iteration.
States are partitioned into blocks of bounded size, with high-traffic states grouped together. In
each iteration a task solves its block exactly, using the previous estimates for states outside it.
Paths that keep cycling between blocks slow convergence, so recent iterates are periodically
extrapolated to their limit (reduced rank extrapolation, a Krylov method). The same algorithm
handles chains of any size.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log10,
    sequence,
    struct,
    try_divide,
    zeroifnull,
)

from tillhouse.folders import IterationCheckpoints, materialize
from tillhouse.operators.frames import union_all
from tillhouse.operators.sequences import (
    count_before,
    last_before,
    sum_before,
    with_running,
)
from tillhouse.operators.skew import join_skewed_lookup

START = "start"

_BLOCK_STATES = 1_024
_SYSTEMS_PER_TASK = 256
_NO_STATE = -1
_TREND_PASSES = 7
_ROUNDING_ERROR = 1e-14
_SOLVED_DDL = "lost long, id long, win double, change double"


def truncate_paths_at_conversion(
    events: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep each path's events through its first conversion (`wins`) and add the `previous` state.

    `state` must be a non-null string other than `START`, which precedes each path's first event.
    """
    history = with_running(
        events,
        by,
        order,
        previous=last_before(col("state")),
        earlier_wins=sum_before(col("wins").cast("int")),
    )
    previous_state = coalesce("previous", lit(START)).alias("previous")
    return history.filter(col("earlier_wins") == 0).select(
        *events.columns, previous_state
    )


class MarkovChain:
    """A chain of `states` (id, state, visits, wins) and transitions, `moves` (id, next_id, moves).

    Visits that neither convert nor transition are drop-offs.
    """

    def __init__(
        self,
        states: DataFrame,
        transitions: DataFrame,
        block_states: int = _BLOCK_STATES,
    ):
        self.states = states
        self.moves = transitions
        self._block_states = block_states
        self._state_count, self._visits = states.agg(
            F.count("*"), F.sum("visits")
        ).first()

    @classmethod
    def from_paths(
        cls, paths: DataFrame, block_states: int = _BLOCK_STATES
    ) -> MarkovChain:
        """Estimate a chain from the transitions in the output of `truncate_paths_at_conversion`."""
        counts = materialize(
            paths.groupBy("previous", "state").agg(
                F.count("*").alias("moves"), count_if("wins").alias("wins")
            )
        )
        start_counts = counts.filter(col("previous") == START).select(
            "previous", "moves", lit(0)
        )
        state_totals = materialize(
            counts.select("state", "moves", "wins")
            .union(start_counts)
            .groupBy("state")
            .agg(F.sum("moves").alias("visits"), F.sum("wins").alias("wins"))
            .withColumn("rarity", -floor(log10("visits")))
        )
        # States with similar traffic and names tend to be connected, so assign them nearby IDs.
        states = materialize(
            with_running(state_totals, [], ["rarity", "state"], id=count_before())
        )
        ids = states.select("state", "id")
        outgoing = join_skewed_lookup(
            counts, ids.toDF("previous", "id"), ["previous"], spread_by="state"
        )
        transitions = join_skewed_lookup(
            outgoing, ids.toDF("state", "next_id"), ["state"], spread_by="id"
        )
        return cls(
            states,
            materialize(transitions.select("id", "next_id", "moves")),
            block_states,
        )

    def win_chances(self, tolerance: float = 1e-6) -> DataFrame:
        """Return each state's conversion probability as `win`, within a relative `tolerance`.

        The probability is exactly 0 for states that cannot reach a conversion.
        """
        solution = self._solve(
            *self._without_corridors(), range(_NO_STATE, 0), tolerance
        )
        return (
            self.states.join(solution, "id", "left")
            .select("state", "win")
            .fillna({"win": 0})
        )

    def win_chances_without(self, tolerance: float = 1e-9) -> DataFrame:
        """Return the conversion probability from `START`, both `base` and `without` each state.

        Each state gets a linear system in which it is a drop-off, and all systems are solved in the
        same iterations. The number of values is quadratic in the number of states, so they are
        distributed over as many tasks as needed.
        """
        systems = range(_NO_STATE, self._state_count)
        start_id = self.states.filter(col("state") == START).select("id").scalar()
        solution = self._solve(self.states, self.moves, systems, tolerance)
        start_probs = solution.filter(col("id") == start_id).select(
            col("lost").alias("id"), "win"
        )
        baseline = start_probs.filter(col("id") == _NO_STATE).select("win").scalar()
        return (
            self.states.filter(col("state") != START)
            .join(start_probs, "id", "left")
            .select(
                "state",
                zeroifnull(baseline).alias("base"),
                zeroifnull("win").alias("without"),
            )
        )

    def _without_corridors(self) -> tuple[DataFrame, DataFrame]:
        """Return equivalent states and transitions with runs of single-successor states compressed.

        Crawlers produce long runs of such states, and each block along a run would cost one
        iteration. Pointer jumping links them all to the end of the run in a few steps.
        """
        checkpoints = IterationCheckpoints(keep=1)
        single_successor = checkpoints.add(
            self.moves.groupBy("id")
            .agg(
                F.count("*").alias("ways"),
                *[F.max(c).alias(c) for c in ("next_id", "moves")],
            )
            .filter(col("ways") == 1)
            .join(self.states, "id")
            .select("id", "visits", "wins", "next_id", "moves")
        )
        for _ in range(self._state_count.bit_length()):
            next_hop = single_successor.select("id", struct("*")).toDF(
                "next_id", "further"
            )
            if join_skewed_lookup(
                single_successor, next_hop, ["next_id"], "id", "left_semi"
            ).isEmpty():
                break
            single_successor = checkpoints.add(
                join_skewed_lookup(
                    single_successor, next_hop, ["next_id"], "id", "left"
                ).selectExpr(
                    "id",
                    "visits",
                    "wins + moves * coalesce(further.wins / further.visits, 0) AS wins",
                    "coalesce(further.next_id, next_id) AS next_id",
                    "moves * coalesce(further.moves / further.visits, 1) AS moves",
                )
            )

        def upsert_compressed(rows: DataFrame) -> DataFrame:
            return rows.join(single_successor, "id", "left_anti").union(
                single_successor.select(rows.columns)
            )

        return upsert_compressed(
            self.states.select("id", "visits", "wins")
        ), materialize(upsert_compressed(self.moves))

    def _solve(
        self,
        states: DataFrame,
        transitions: DataFrame,
        systems: range,
        tolerance: float,
    ) -> DataFrame:
        """Solve for each positive `win` by state `id` and system, keyed by removed state (`lost`)."""
        is_same_block = self._block("id") == self._block("next_id")
        equations = materialize(
            states.select("id", "visits", "wins").unionByName(
                transitions.filter(is_same_block), True
            )
        )
        cross_block = transitions.filter(~is_same_block)
        checkpoints = IterationCheckpoints(keep=_TREND_PASSES)
        empty_estimates = states.selectExpr("id AS lost", "id", "0D AS win").limit(0)
        estimates = checkpoints.add(
            self._pass(equations, cross_block, empty_estimates, systems)
        )
        if cross_block.isEmpty():
            return estimates

        # One iteration's change can recur about once per visit, so scale the tolerance accordingly.
        threshold = max(tolerance / self._visits, _ROUNDING_ERROR) * col("win")
        for extrapolation_interval in count(12, 4):
            iterates = deque(maxlen=_TREND_PASSES)
            for _ in range(extrapolation_interval):
                estimates = checkpoints.add(
                    self._pass(equations, cross_block, estimates, systems)
                )
                if estimates.filter(F.abs("change") > threshold).isEmpty():
                    return estimates
                iterates.append(estimates)
            estimates = checkpoints.add(_extrapolate(iterates))

    def _pass(
        self,
        equations: DataFrame,
        cross_block: DataFrame,
        estimates: DataFrame,
        systems: range,
    ) -> DataFrame:
        """Run one block Jacobi iteration from `estimates` and record each value's `change`."""
        batch_starts = range(systems.start, systems.stop, _SYSTEMS_PER_TASK)
        all_batch_starts = sequence(
            lit(batch_starts[0]), lit(batch_starts[-1]), lit(batch_starts.step)
        )
        batch_start = (
            col("lost") - (col("lost") - batch_starts.start) % batch_starts.step
        )

        successor_probs = estimates.select("lost", col("id").alias("next_id"), "win")
        contributions = cross_block.join(successor_probs, "next_id").selectExpr(
            "lost", "id", "0D", "moves * win"
        )
        inputs = (
            estimates.selectExpr("lost", "id", "win", "0D AS gain")
            .union(contributions)
            .groupBy("lost", "id")
            .agg(F.sum("win").alias("win"), F.sum("gain").alias("gain"))
            .withColumn("share", batch_start.cast("int"))
        )

        def solve_group(
            key: tuple, block: pa.Table, block_inputs: pa.Table
        ) -> pa.Table:
            first_system = key[1].as_py()
            batch_systems = np.arange(
                first_system, min(first_system + batch_starts.step, batch_starts.stop)
            )
            return _solve_block(block, block_inputs, batch_systems)

        grouped = [
            df.withColumn("block", self._block("id")).groupBy("block", "share")
            for df in (equations.withColumn("share", explode(all_batch_starts)), inputs)
        ]
        return grouped[0].cogroup(grouped[1]).applyInArrow(solve_group, _SOLVED_DDL)

    def _block(self, id_col: str) -> Column:
        return expr(f"{id_col} DIV {self._block_states}")


def _solve_block(block: pa.Table, inputs: pa.Table, systems: np.ndarray) -> pa.Table:
    def to_arrays(table: pa.Table, *names: str) -> list[np.ndarray]:
        return [column.to_numpy() for column in table.select(names).drop_null().columns]

    ids, visits, conversions = to_arrays(block.sort_by("id"), "id", "visits", "wins")
    transitions = np.zeros((len(ids), len(ids)))
    sources, targets, counts = to_arrays(block, "id", "next_id", "moves")
    transitions[sources - ids[0], targets - ids[0]] = counts

    previous, contributions = np.zeros((2, len(ids), len(systems)))
    if len(inputs):
        input_ids, removed, *values = to_arrays(inputs, "id", "lost", "win", "gain")
        (
            previous[input_ids - ids[0], removed - systems[0]],
            contributions[input_ids - ids[0], removed - systems[0]],
        ) = values

    exits = np.maximum(visits - transitions.sum(axis=1), 0)
    solution = _eliminate(
        transitions,
        exits,
        contributions + conversions[:, None],
        ids[:, None] == systems,
    ).clip(max=1)
    state_idx, system_idx = np.nonzero(solution + previous)
    values = (
        solution[state_idx, system_idx],
        (solution - previous)[state_idx, system_idx],
    )
    return pa.table(
        [systems[system_idx], ids[state_idx], *values], ["lost", "id", "win", "change"]
    )


def _eliminate(
    transitions: np.ndarray, exits: np.ndarray, rhs: np.ndarray, is_removed: np.ndarray
) -> np.ndarray:
    """Solve `x * (exits + transitions.sum(1)) = rhs + transitions @ x`, with x = 0 if `is_removed`.

    Each column is a system with at most one removed state. The half of the states not containing it
    is eliminated once for all such columns. The algorithm is subtraction-free (Grassmann, Taksar
    and Heyman, 1985), so tiny probabilities keep their precision and zeros stay exactly 0.
    """
    if len(exits) == 1:
        return np.where(is_removed, 0, rhs / exits)
    solution = np.zeros(rhs.shape)
    low = slice(len(exits) // 2)
    high = slice(len(exits) // 2, None)
    removed_in_low = is_removed[low].any(axis=0)
    for retained, eliminated, systems in (
        (low, high, removed_in_low),
        (high, low, ~removed_in_low),
    ):
        if not systems.any():
            continue
        size = len(exits[retained])
        augmented = np.column_stack([transitions[:, retained], exits, rhs[:, systems]])
        outflow = augmented[eliminated, : size + 1].sum(axis=1)
        none_removed = np.zeros_like(augmented[eliminated], bool)
        coefficients = _eliminate(
            transitions[eliminated, eliminated],
            outflow,
            augmented[eliminated],
            none_removed,
        )
        reduced = augmented[retained] + transitions[retained, eliminated] @ coefficients
        reduced_solution = _eliminate(
            reduced[:, :size],
            reduced[:, size],
            reduced[:, size + 1 :],
            is_removed[retained, systems],
        )
        solution[retained, systems] = reduced_solution
        solution[eliminated, systems] = (
            coefficients[:, :size] @ reduced_solution + coefficients[:, size + 1 :]
        )
    return solution


def _extrapolate(iterates: Sequence[DataFrame]) -> DataFrame:
    """Return the linear combination of recent iterates that minimizes each system's residual."""

    def pivot_by_iteration(column: str) -> list[Column]:
        return [expr(f"sum(IF(age = {n}, {column}, 0))") for n in range(len(iterates))]

    def diff(values: list[Column]) -> list[Column]:
        return [current - previous for previous, current in pairwise(values)]

    probs = pivot_by_iteration("win")
    changes = pivot_by_iteration("change")
    scaled_residuals = [
        try_divide(delta, F.max("win")) for delta in (*diff(changes), changes[-1])
    ]
    history = (
        union_all(df.withColumn("age", lit(n)) for n, df in enumerate(iterates))
        .groupBy("lost", "id")
        .agg(probs[-1], array(diff(probs)), array(scaled_residuals))
        .toDF("lost", "id", "win", "steps", "residuals")
    )
    size = len(iterates)
    residuals = col("residuals")
    dot_products = [
        F.sum(residuals[i] * residuals[j]) for i in range(size - 1) for j in range(size)
    ]

    def solve_least_squares(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array(batch["sums"].flatten().fill_null(0)).reshape(
                -1, size - 1, size
            )
            normal_matrix = sums[..., :-1] + _ROUNDING_ERROR**2 * np.identity(size - 1)
            weights = np.linalg.pinv(normal_matrix, 1e-13) @ sums[..., -1:]
            yield pa.record_batch(
                {"lost": batch["lost"], "weights": [*weights[..., 0]]}
            )

    sums = history.groupBy("lost").agg(array(dot_products).alias("sums"))
    system_weights = materialize(
        sums.mapInArrow(solve_least_squares, "lost long, weights array<double>")
    )
    correction = sum(col("weights")[n] * col("steps")[n] for n in range(size - 1))
    prob = greatest(least(col("win") - correction, lit(1.0)), lit(0.0))
    return join_skewed_lookup(history, system_weights, ["lost"], spread_by="id").select(
        "lost", "id", prob.alias("win")
    )
