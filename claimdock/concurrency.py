"""Helpers for running independent Spark jobs concurrently and dependent jobs sequentially."""

import threading
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from typing import TypeVar
from weakref import WeakValueDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8

Result = TypeVar("Result")

_named_locks: WeakValueDictionary[str, threading.RLock] = WeakValueDictionary()
_registry_lock = threading.Lock()


def concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs concurrently in the caller's job group and return their results in order.

    If any job fails, wait for all jobs to finish, then raise the first error in submission order.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def named_lock(name: str) -> AbstractContextManager:
    """Return the reentrant lock for ``name``, shared by all threads in this application."""
    with _registry_lock:
        return _named_locks.setdefault(name, threading.RLock())
