"""Run independent Spark actions of one load side by side.

Spark schedules jobs submitted from several driver threads concurrently, so
writes of tables that do not read each other (the dimensions of one batch,
or the fact, pending and rejected tables) overlap instead of queueing.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

MAX_PARALLEL = 5


def run_all(tasks: dict[str, Callable[[], None]], max_parallel: int = MAX_PARALLEL) -> dict[str, BaseException]:
    """Run every task; return the exception of each task that failed (others still complete)."""
    if not tasks:
        return {}
    errors: dict[str, BaseException] = {}
    with ThreadPoolExecutor(max_workers=min(max_parallel, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        for name, fut in futures.items():
            exc = fut.exception()
            if exc is not None:
                errors[name] = exc
    return errors


def run_all_or_raise(tasks: dict[str, Callable[[], None]], max_parallel: int = MAX_PARALLEL) -> None:
    errors = run_all(tasks, max_parallel)
    if errors:
        name, exc = next(iter(errors.items()))
        raise RuntimeError(f"{name} failed: {exc}") from exc
