"""Studio collaboration graph: connected components, partner counts and PageRank.

The graph is stored as teams, where a team is a distinct set of studios with the number of titles
that credit it. Components and PageRank need k rows for a team of k studios, however many titles the
team appears on. Only partner counting enumerates studio pairs, and only for teams of up to
``MAX_SMALL_TEAM_SIZE``. Every pass is materialized, so losing an executor recomputes at most that pass.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode_outer,
    get,
    lit,
    md5,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from celscope.errors import ConvergenceError
from celscope.operators.components import connected_components
from celscope.operators.skew import HotKeys, skew_aware_join
from celscope.operators.studios import credited_studios
from celscope.sources.workspace import materialize

DAMPING_FACTOR = 0.85
PAGERANK_TOLERANCE = 1e-8
MAX_SMALL_TEAM_SIZE = 32

_STEPS_PER_PASS = 6
_MAX_PASSES = 100


def build_team_memberships(catalog: DataFrame) -> DataFrame:
    """Materialize one row per ``team`` and ``studio``, with the team's ``size``, ``titles`` and first studio."""
    teams = catalog.groupBy(sort_array(credited_studios()).alias("studios")).agg(
        count("*").alias("titles")
    )
    keyed_teams = teams.select(
        unhex(md5(to_json("studios"))).alias("team"),
        size("studios").alias("size"),
        get("studios", 0).alias("first_studio"),
        "*",
    )
    return materialize(
        keyed_teams.withColumn("studio", explode_outer("studios"))
        .drop("studios")
        .dropna()
    )


def find_studio_components(catalog: DataFrame) -> DataFrame:
    """Return each studio with the name and size of its connected component.

    A component is named after its first studio in code point order.
    """
    memberships = build_team_memberships(catalog)
    edges = memberships.filter("studio <> first_studio").selectExpr(
        "studio AS a", "first_studio AS b"
    )
    components = materialize(
        memberships.select("studio")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "studio"),
            "studio",
            "left",
        )
        .select("studio", coalesce("component", "studio").alias("group_name"))
    )
    sizes = materialize(
        components.groupBy("group_name").agg(count("*").alias("group_size"))
    )
    return skew_aware_join(
        components, sizes, ["group_name"], "inner", ["studio"]
    ).select(*components.columns, "group_size")


def compute_studio_pagerank(
    catalog: DataFrame,
    damping: float = DAMPING_FACTOR,
    tolerance: float = PAGERANK_TOLERANCE,
) -> DataFrame:
    """Compute each studio's partner count and PageRank, with edges weighted by shared titles.

    With uniform teleportation from dangling nodes (studios without partners), PageRank is proportional
    to the solution of ``visits = 1 + damping * inflow``, in which a dangling node has ``visits = 1``.
    """
    memberships = build_team_memberships(catalog)
    collaborations = memberships.filter("size > 1")
    metrics = materialize(
        memberships.select("studio")
        .distinct()
        .join(_count_partners(collaborations), "studio", "left")
        .join(_solve_pagerank(collaborations, damping, tolerance), "studio", "left")
        .fillna({"partners": 0, "visits": 1.0})
    )
    influence = col("visits") / metrics.agg(F.sum("visits")).scalar()
    return metrics.select("studio", "partners", influence.alias("influence"))


def _count_partners(memberships: DataFrame) -> DataFrame:
    """Compute the exact number of other studios that share a team with each studio."""
    is_large = col("size") > MAX_SMALL_TEAM_SIZE
    large_teams = memberships.filter(is_large)
    small_teams = memberships.filter(~is_large)
    counts = _count_large_team_partners(large_teams).union(
        _find_small_team_only_partners(small_teams, large_teams)
    )
    return counts.groupBy("studio").agg(F.sum("partners").alias("partners"))


def _find_small_team_only_partners(
    small_teams: DataFrame, large_teams: DataFrame
) -> DataFrame:
    """Return one row for each studio of each pair that shares a small team but no large team.

    Each pair is looked up through the studio with fewer large teams, to avoid fan-out on hub studios.
    """
    large_team_counts = materialize(
        large_teams.groupBy("studio").agg(count("*").alias("load"))
    )
    memberships = skew_aware_join(
        small_teams, large_team_counts, ["studio"], "left", ["team"]
    )
    teams = memberships.groupBy("team").agg(
        sort_array(collect_list(struct("load", "studio")))["studio"].alias("all")
    )
    pairs = materialize(
        teams.select("all", posexplode("all").alias("place", "studio"))
        .selectExpr("studio", "explode(slice(all, place + 2, size(all))) AS partner")
        .distinct()
    )
    large_team_pairs = skew_aware_join(
        pairs, large_teams.select("team", "studio"), ["studio"], "inner", ["partner"]
    ).join(
        large_teams.selectExpr("team", "studio AS partner"),
        ["team", "partner"],
        "left_semi",
    )
    small_only_pairs = pairs.join(large_team_pairs, ["studio", "partner"], "left_anti")
    return small_only_pairs.selectExpr(
        "explode(array(studio, partner)) AS studio", "1L AS partners"
    )


def _count_large_team_partners(memberships: DataFrame) -> DataFrame:
    """Count the distinct studios across each studio's large teams, excluding the studio itself.

    Studios in exactly the same large teams (``twins``) have the same count, so it is computed for one
    representative. Partners in a studio's largest team (``home``) are counted from the team size alone.
    """
    signature = struct(
        *(bit_xor(xxhash64(lit(seed), "team")) for seed in (0, 1))
    ).alias("signature")
    studios = materialize(
        memberships.groupBy("studio").agg(
            signature, F.max(struct("size", "team")).alias("home")
        )
    )
    representatives = materialize(
        studios.groupBy("signature", "home").agg(
            F.min("studio").alias("studio"), count("*").alias("twins")
        )
    )
    joined = skew_aware_join(
        memberships.select("team", "studio"),
        representatives,
        ["studio"],
        "inner",
        ["team"],
    )
    outside_counts = _count_partners_outside_largest_team(
        materialize(joined.selectExpr("team", "studio", "twins", "home.team AS home"))
    )
    counts = representatives.join(outside_counts, "studio", "left").selectExpr(
        "signature", "home.size - 1 + coalesce(away, 0) AS partners"
    )
    return skew_aware_join(
        studios, materialize(counts), ["signature"], "inner", ["studio"]
    ).select("studio", "partners")


def _count_partners_outside_largest_team(memberships: DataFrame) -> DataFrame:
    """Count each representative studio's partners that are not in its largest team."""
    partners = memberships.selectExpr("team", "studio AS partner", "twins")
    return (
        skew_aware_join(
            memberships.filter("team <> home").drop("twins"),
            partners,
            ["team"],
            "inner",
            ["studio"],
        )
        .drop("team")
        .distinct()
        .join(
            partners.selectExpr("team AS home", "partner"),
            ["home", "partner"],
            "left_anti",
        )
        .groupBy("studio")
        .agg(F.sum("twins").alias("away"))
    )


def _solve_pagerank(
    memberships: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Solve ``visits = 1 + damping * inflow`` until every studio converges within a relative ``tolerance``.

    A studio's contribution to each partner is its visits divided by its total edge weight. Summing the
    contributions per team and subtracting a member's own gives its inflow from all other members at once.

    The graph is undirected, so the iteration's eigenvalues are real and it can be over-relaxed
    (Golub and Varga, 1961), which needs under a third of the steps of plain power iteration.
    """
    relaxation = 2 / (1 + math.sqrt(1 - damping**2))
    team_studios = memberships.select("team", "studio", "titles")
    hot_keys = HotKeys.find(team_studios, ["studio"])

    contribution = col("visits") / col("strength")
    inflow = col("titles") * (
        F.sum(contribution).over(Window.partitionBy("team")) - contribution
    )
    target = 1 + damping * F.sum("received")
    current = F.max("visits")
    previous = F.max("previous")
    update_exprs = (
        F.max("strength").alias("strength"),
        (previous + relaxation * (target - previous)).alias("visits"),
        current.alias("previous"),
        (F.abs(target - current) <= tolerance * current).alias("settled"),
    )

    strengths = memberships.groupBy("studio").agg(
        F.sum(col("titles") * (col("size") - 1)).alias("strength")
    )
    state = strengths.withColumns(
        dict.fromkeys(["visits", "previous"], lit(1 / (1 - damping)))
    )
    for _ in range(_MAX_PASSES):
        for _ in range(_STEPS_PER_PASS):
            joined = hot_keys.join(team_studios, state, "inner", ["team"])
            state = (
                joined.withColumn("received", inflow)
                .groupBy("studio")
                .agg(*update_exprs)
            )
        state = materialize(state)
        if state.filter("NOT settled").isEmpty():
            return state.select("studio", "visits")
    raise ConvergenceError(
        f"influence did not settle in {_MAX_PASSES * _STEPS_PER_PASS} steps"
    )
