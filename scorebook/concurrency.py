"""Submit independent Spark actions concurrently so that small jobs can use idle cores."""

import logging
import threading
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import cache, partial
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

MAX_CONCURRENT_ACTIONS = 8


class StepOutcome(NamedTuple):
    """The return value of a named step, or its error message if it failed."""

    name: str
    value: Any
    error: str | None


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run all actions and return their results in order. Raises the first failure."""
    # Each thread inherits the caller's job group, so cancelling the caller cancels them all.
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], step: Callable[[str], Any]
) -> list:
    """Run ``step`` for every name and return the results in order. Raises the first failure."""
    return run_concurrently(spark, *(partial(step, name) for name in names))


def try_map_concurrently(
    spark: SparkSession,
    names: Iterable[str],
    step: Callable[[str], Any],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[StepOutcome]:
    """Run ``step`` for every name, logging and recording failures without stopping other steps."""

    def try_step(name: str) -> StepOutcome:
        try:
            return StepOutcome(name, step(name), None)
        except Exception as error:
            log.exception("%s failed", name)
            return StepOutcome(name, None, _format_error(error))

    return run_concurrently(
        spark, *(partial(try_step, name) for name in names), at_once=at_once
    )


def once(action: Callable[[], Any]) -> Callable[[], Any]:
    """Memoize an action across threads. The first caller runs it while the others block."""
    lock = threading.Lock()
    cached_action = cache(action)

    def get_result() -> Any:
        with lock:
            return cached_action()

    return get_result


def _format_error(error: Exception) -> str:
    message = str(error).partition("\n\tat ")[0]
    return f"{type(error).__name__}: {message}"
