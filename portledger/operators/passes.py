"""Run a SQL statement iteratively until it converges, checkpointing each iteration to shared scratch storage."""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame

from portledger.sources.scratch import (
    save,
    save_and_test,
    create_scratch_folder,
    scratch_scope,
)


def keeping_only_the_result(
    algorithm: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate an algorithm to save its result and then delete its intermediate checkpoints."""

    @wraps(algorithm)
    def wrapper(df: DataFrame, *args: DataFrame) -> DataFrame:
        result_folder = create_scratch_folder(df.sparkSession)
        with scratch_scope():
            return save(algorithm(df, *args), result_folder)

    return wrapper


def iterate_until_converged(
    query: str, initial_df: DataFrame, unfinished: str
) -> DataFrame:
    """Rerun ``query`` on its own output, bound as ``state``, while any row matches the ``unfinished`` predicate."""
    state_df, has_unfinished = save_and_test(initial_df, unfinished)
    while has_unfinished:
        state_df, has_unfinished = save_and_test(
            state_df.sparkSession.sql(query, state=state_df), unfinished
        )
    return state_df
