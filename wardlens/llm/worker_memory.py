"""Utilities for releasing Python worker memory between tasks.

Spark reuses a worker for the lifetime of its executor. Unless memory is explicitly released, a
worker retains the caches and peak allocations of every operator it has run.
"""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import Any, TypeVar

import pyarrow as pa

Result = TypeVar("Result")

# Maps each cached function to its cache statistics at the end of the previous task.
_caches: dict[Any, tuple] = {}


def worker_cache(function: Callable[..., Result]) -> Callable[..., Result]:
    """Wrap a function in a two-entry LRU cache that is cleared if a task ends without using it."""
    cached_func = lru_cache(maxsize=2)(function)
    _caches[cached_func] = cached_func.cache_info()
    return cached_func


def release_memory_after(results: Iterable[Result]) -> Iterator[Result]:
    """Yield a task's results, then clear unused caches and release freed memory to the OS."""
    yield from results
    for cached_func, previous_info in _caches.items():
        if cached_func.cache_info() == previous_info:
            cached_func.cache_clear()
        _caches[cached_func] = cached_func.cache_info()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)
