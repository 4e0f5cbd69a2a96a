"""Pearson correlations for many column pairs at once, using pairwise-complete observations."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    expr,
    get,
    inline,
    least,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from celscope.functions.names import quoted
from celscope.functions.numeric import clip, safe_divide
from celscope.sources.workspace import materialize

# A variance below this fraction of the mean square has lost too much precision to catastrophic cancellation.
_MIN_RELATIVE_VARIANCE = 1e-5

# Maps each pair ID to the indexes i of its two ``v<i>`` columns.
_IndexedPairs = Mapping[int, tuple[int, int]]


def compute_pearson(
    df: DataFrame, pairs: Iterable[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the correlation ``r`` of each pair ``col_x``, ``col_y`` over the ``n`` rows where both are non-null.

    ``r`` is null if either column is constant over those rows. ``titles`` is the group's row count
    and ``non_null`` is the smaller of the two columns' non-null counts.

    A single pass of raw sums usually suffices. Pairs whose variance is too small relative to their
    magnitude are recomputed with Spark's slower, numerically stable centred aggregates.
    """
    names_x, names_y = (list(names) for names in zip(*pairs))
    columns = list(dict.fromkeys(names_x + names_y))
    indexed_pairs = {
        pair_id: (columns.index(x), columns.index(y))
        for pair_id, (x, y) in enumerate(zip(names_x, names_y))
    }
    values = df.selectExpr(
        *by, *(f"double({quoted(name)}) AS v{i}" for i, name in enumerate(columns))
    )

    moments = materialize(
        _moments_from_sums(
            _sums_by_null_pattern(values, indexed_pairs, by), indexed_pairs, by
        )
    )
    imprecise_ids = [
        row.pair
        for row in moments.filter("varies AND imprecise")
        .select("pair")
        .distinct()
        .collect()
    ]
    if imprecise_ids:
        recomputed = _compute_centred_moments(
            values, {pair_id: indexed_pairs[pair_id] for pair_id in imprecise_ids}, by
        )
        moments = (
            moments.filter(~col("pair").isin(imprecise_ids))
            .drop("imprecise")
            .unionByName(recomputed)
        )

    r = clip(
        safe_divide("covariance", sqrt("variance_x") * sqrt("variance_y")), -1.0, 1.0
    )
    return moments.select(
        *by,
        get(lit(names_x), "pair").alias("col_x"),
        get(lit(names_y), "pair").alias("col_y"),
        "n",
        when(col("varies"), r).alias("r"),
        "titles",
        "non_null",
    )


def _sums_by_null_pattern(
    values: DataFrame, pairs: _IndexedPairs, by: Sequence[str]
) -> DataFrame:
    """Aggregate rows by null pattern, so that each row costs one update rather than one per pair."""
    columns = values.drop(*by).columns

    def aggregate_columns(template: str, name: str) -> Column:
        return _sql_array(template.format(v=column) for column in columns).alias(name)

    return values.groupBy(*by, *(col(column).isNull() for column in columns)).agg(
        count("*").alias("rows"),
        aggregate_columns("min({v})", "lows"),
        aggregate_columns("max({v})", "highs"),
        aggregate_columns("sum({v})", "sums"),
        aggregate_columns("sum({v} * {v})", "squares"),
        _sql_array(f"sum(v{x} * v{y})" for x, y in pairs.values()).alias("products"),
    )


def _moments_from_sums(
    pattern_sums: DataFrame, pairs: _IndexedPairs, by: Sequence[str]
) -> DataFrame:
    """Compute each pair's moments from the null patterns in which both of its columns are non-null."""
    row_count = col("rows")
    has_x, has_y = (get("lows", side).isNotNull() for side in ("x", "y"))
    has_both = has_x & has_y

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, row_count).otherwise(0))

    n = count_where(has_both)

    def mean(sums_col: str, index_col: str) -> Column:
        return try_divide(F.sum(when(has_both, get(sums_col, index_col))), n)

    def varies(side: str) -> Column:
        return F.min(when(has_both, get("lows", side))) < F.max(
            when(has_both, get("highs", side))
        )

    exploded_pairs = inline(
        _sql_array(
            f"struct({pair_id} AS pair, {x} AS x, {y} AS y)"
            for pair_id, (x, y) in pairs.items()
        )
    )
    return (
        pattern_sums.select("*", exploded_pairs)
        .groupBy(*by, "pair")
        .agg(
            F.sum(row_count).alias("titles"),
            least(count_where(has_x), count_where(has_y)).alias("non_null"),
            n.alias("n"),
            (varies("x") & varies("y")).alias("varies"),
            mean("sums", "x").alias("x"),
            mean("sums", "y").alias("y"),
            mean("squares", "x").alias("xx"),
            mean("squares", "y").alias("yy"),
            mean("products", "pair").alias("xy"),
        )
        .selectExpr(
            "* EXCEPT (x, y, xx, yy, xy)",
            "xy - x * y AS covariance",
            "xx - x * x AS variance_x",
            "yy - y * y AS variance_y",
            f"least(try_divide(variance_x, xx), try_divide(variance_y, yy)) < {_MIN_RELATIVE_VARIANCE} AS imprecise",
        )
    )


def _compute_centred_moments(
    values: DataFrame, pairs: _IndexedPairs, by: Sequence[str]
) -> DataFrame:
    """Compute each pair's moments with centred aggregates, exploding each input row into one row per pair.

    ``corr`` is not used because it fails on a constant column.
    """
    exploded_pairs = inline(
        _sql_array(
            f"struct({pair_id} AS pair, v{x} AS x, v{y} AS y)"
            for pair_id, (x, y) in pairs.items()
        )
    )
    x = when(col("y").isNotNull(), col("x"))
    y = when(col("x").isNotNull(), col("y"))
    return (
        values.select(*by, exploded_pairs)
        .groupBy(*by, "pair")
        .agg(
            count("*").alias("titles"),
            least(count("x"), count("y")).alias("non_null"),
            count(x).alias("n"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
            covar_pop(x, y).alias("covariance"),
            var_pop(x).alias("variance_x"),
            var_pop(y).alias("variance_y"),
        )
    )


def _sql_array(elements: Iterable[str]) -> Column:
    """Build an array from SQL expressions. One SQL string is much faster to build than many Column objects."""
    return expr(f"array({', '.join(elements)})")
