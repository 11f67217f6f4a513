"""The two iteration loops used by every graph algorithm.

Both chain a few steps lazily and checkpoint once per pass. Spark reuses each step's shuffle in the
next, so nothing is recomputed within a pass and the number of jobs depends only on the graph's
depth. Convergence is checked with metrics observed while the checkpoint is written.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from headwater.operators.checkpoints import checkpoint_with, measure
from headwater.operators.rows import union_all
from headwater.operators.skew import rows_per_task

Step = Callable[[DataFrame], DataFrame]

STEPS_PER_PASS = 5
# State-to-frontier size ratio above which splitting off converged searches is worth the cost.
_ROWS_PER_FRONTIER_ROW = 10
_FRONTIER_COLUMN = "_open"


class _PassResult(NamedTuple):
    """The checkpointed rows of a pass and the frontier left to expand, with their row counts."""

    rows: DataFrame
    row_count: int
    frontier: DataFrame
    open_count: int


def unroll(start: DataFrame, step: Step, max_steps: int) -> DataFrame:
    """Checkpoint and return the union of ``step(start)``, ``step(step(start))`` and so on."""
    pass_dfs, frontier = [], start
    for num_steps in _iter_pass_sizes(max_steps):
        step_dfs = [step(frontier)]
        while len(step_dfs) < num_steps:
            step_dfs.append(step(step_dfs[-1]))
        checkpointed_df, _, frontier, frontier_count = _store(
            _union_with_frontier_flag(step_dfs)
        )
        pass_dfs.append(checkpointed_df)
        if not frontier_count:
            break
    return union_all(pass_dfs) if pass_dfs else step(start).limit(0)


def propagate(
    start: DataFrame,
    step: Step,
    value: str,
    merge: Callable[[Column], Column] = F.min,
    *,
    gauge: Callable[[Column], Column] = lambda merged: merged,
    max_steps: int | None = None,
    search: str | None = None,
) -> DataFrame:
    """Propagate values with ``step`` until convergence and return the merged value for each key.

    All columns except ``value`` form the key. ``merge`` must be an aggregate that is insensitive
    to order and duplicates, such as ``min``. ``gauge`` derives the value used to detect changes;
    only keys for which it changed are expanded in the next pass.

    ``search`` names a key column that identifies independent searches; it must be non-null and
    preserved by ``step``. Converged searches can then be split off from the state instead of being
    shuffled until the deepest one finishes.
    """
    keys = [name for name in start.columns if name != value]
    merged_value = merge(col(value))
    propagated_value = merge(when(~col(_FRONTIER_COLUMN), col(value)))
    has_changed = ~gauge(merged_value).eqNullSafe(gauge(propagated_value))
    merged_value = merged_value.alias(value)

    state = frontier = start
    converged_dfs, mostly_converged = [], False
    for num_steps in _iter_pass_sizes(max_steps):
        if search and mostly_converged:
            active_searches = measure(frontier.select(search).distinct())
            if active_searches.is_small:
                converged_dfs.append(
                    state.join(active_searches.join_side, search, "anti")
                )
                state = state.join(active_searches.join_side, search, "semi")
        step_dfs = [state]
        for _ in range(num_steps - 1):
            frontier = step(frontier).groupBy(keys).agg(merged_value)
            step_dfs.append(frontier)
        step_dfs.append(step(frontier))
        updated_state = (
            _union_with_frontier_flag(step_dfs)
            .groupBy(keys)
            .agg(merged_value, has_changed.alias(_FRONTIER_COLUMN))
        )
        state, row_count, frontier, frontier_count = _store(updated_state)
        if not frontier_count:
            break
        mostly_converged = row_count > max(
            frontier_count * _ROWS_PER_FRONTIER_ROW, rows_per_task(state)
        )
    return union_all([state, *converged_dfs])


def _iter_pass_sizes(max_steps: int | None) -> Iterator[int]:
    if max_steps is None:
        return repeat(STEPS_PER_PASS)
    return (
        min(remaining, STEPS_PER_PASS)
        for remaining in range(max_steps, 0, -STEPS_PER_PASS)
    )


def _union_with_frontier_flag(step_dfs: Sequence[DataFrame]) -> DataFrame:
    frontier = step_dfs[-1].withColumn(_FRONTIER_COLUMN, lit(True))
    if len(step_dfs) == 1:
        return frontier
    return (
        union_all(step_dfs[:-1])
        .withColumn(_FRONTIER_COLUMN, lit(False))
        .unionByName(frontier)
    )


def _store(marked: DataFrame) -> _PassResult:
    checkpointed_df, counts = checkpoint_with(
        marked, rows=count("*"), open=count_if(_FRONTIER_COLUMN)
    )
    frontier = checkpointed_df.filter(_FRONTIER_COLUMN).drop(_FRONTIER_COLUMN)
    return _PassResult(
        checkpointed_df.drop(_FRONTIER_COLUMN), counts["rows"], frontier, counts["open"]
    )
