"""Deterministic, fixed-size sampling for scatter plots."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from celscope import rules
from celscope.operators.ordered import take_lowest_hashes
from celscope.operators.selection import filter_complete_cases
from celscope.schema import KEY


def sample_titles(
    df: DataFrame, size: int = rules.SAMPLE_SIZE, seed: int = rules.SEED
) -> DataFrame:
    """Return the ``size`` titles with the lowest seeded hash of their key, or all titles if there are fewer.

    Unlike ``DataFrame.sample``, the size is exact and the result does not depend on partitioning.
    """
    return take_lowest_hashes(df, xxhash64(lit(seed), KEY), size, KEY)


def sample_for_scatter_plot(
    selection: DataFrame,
    x: str,
    log_axis: bool = False,
    size: int = rules.SAMPLE_SIZE,
    seed: int = rules.SEED,
) -> DataFrame:
    """Sample titles that have both a score and ``x``. With ``log_axis``, ``x`` must also be positive."""
    points = filter_complete_cases(
        selection, [x, "score"], positive=[x] if log_axis else []
    )
    return sample_titles(points.select(KEY, "title", "type", x, "score"), size, seed)
