"""Caching for large column expressions, which take longer to build than a small query takes to run."""

from collections.abc import Callable
from functools import lru_cache, wraps

from pyspark import SparkContext


def built_once(build: Callable) -> Callable:
    """Memoize an expression builder. Columns are backed by JVM objects, so results are cached per SparkContext."""

    @lru_cache(maxsize=64)
    def cached_build(_context: SparkContext, *args):
        return build(*args)

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
