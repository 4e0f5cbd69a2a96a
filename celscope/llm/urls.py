"""Allowing and blocking URLs by rules on their host and path. Only built-in functions are used.

Each URL is expanded into the expressions that a rule could have: a suffix of its host followed by a
prefix of its path. These meet the rules in an equi-join on the first bytes of their SHA-256, so the cost
does not grow with the number of rules. A hit counts only if the whole digest agrees as well.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    conv,
    explode,
    expr,
    length,
    lit,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    to_json,
    translate,
    unhex,
    when,
    xxhash64,
)

from celscope.errors import InputError
from celscope.functions.names import quoted
from celscope.operators.skew import skew_aware_join
from celscope.sources.workspace import materialize

VERDICTS = ("allow", "block")
PREFIX_BYTES = 4
# A longer rule is an error. This bounds the lists of rule shapes, and so the expressions of one URL.
MAX_RULE_LENGTH = 8192

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_OUTPUT_COLUMNS = ("host", "path", "rule", "verdict")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the ``rule`` that decides it and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and has A-Z in lower case. The
    path runs on to ``?`` or ``#``. Both are empty for a null URL or one without ``://``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains if the
    path starts with its own; a null path is empty, and a rule without host or verdict is ignored. The
    longest rule wins, then ``block``, then the longer host. With none, ``rule`` is null and the verdict
    is ``default``. Repeated rows and rules change nothing for any other row.
    """
    listed = materialize(
        _prepare_rules(rules, prefix_bytes).withColumnRenamed("digest", "listed")
    )
    located = pages.select(
        struct("*").alias("row"),
        _ascii_lower(_extract_url_part(1)).alias("host"),
        _extract_url_part(2).alias("path"),
    )
    expressions = _with_digest(
        _expand_url_expressions(located.select("host", "path").distinct(), listed),
        "expression",
        prefix_bytes,
    )
    hits = skew_aware_join(expressions, listed, ["prefix"], "inner", ["host", "path"])
    confirmed = when(col("digest") == col("listed"), col("precedence"))
    winners = (
        hits.groupBy("host", "path")
        .agg(F.max(confirmed).alias("winner"))
        .filter("winner IS NOT NULL")
    )
    decided = materialize(
        winners.select("host", "path", "winner.rule", "winner.verdict")
    )

    numbered = located.withColumn("lot", xxhash64(to_json("row")))
    judged = skew_aware_join(
        numbered, decided, ["host", "path"], "left", ["lot"]
    ).fillna({"verdict": default})
    return judged.select(
        *(
            f"row.{quoted(name)}"
            for name in pages.columns
            if name.lower() not in _OUTPUT_COLUMNS
        ),
        *_OUTPUT_COLUMNS,
    )


def _prepare_rules(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """One row per distinct rule, with its shape and a ``precedence`` that is greatest for the winner."""
    usable = rules.filter("host <> '' AND verdict IS NOT NULL")
    parts = usable.select(
        _ascii_lower(col("host")).alias("host"),
        expr("coalesce(path, '') AS path"),
        "verdict",
    )
    shaped = parts.distinct().selectExpr(
        "host || path AS rule",
        "size(split(host, '[.]')) AS labels",
        "length(path) AS path_length",
        "struct(length(rule) AS length, verdict, length(host) AS host_length, rule AS rule) AS precedence",
        f"""verdict IN {VERDICTS} AND length(host || path) <= {MAX_RULE_LENGTH}
            AND NOT contains(host, '/') AND (path = '' OR startswith(path, '/')) AS valid""",
    )
    return _with_digest(shaped, "rule", prefix_bytes)


def _expand_url_expressions(addresses: DataFrame, listed: DataFrame) -> DataFrame:
    """Each address with every ``expression`` whose number of host labels and path length some rules have."""
    shapes = listed.agg(
        collect_set("labels"),
        collect_set("path_length"),
        F.min(when(~col("valid"), col("precedence.rule"))),
    )
    labels, lengths, invalid = shapes.first()
    if invalid:
        raise InputError(
            f"a rule needs a host, a path from '/' and a verdict of allow or block: {invalid[:200]!r}"
        )

    def up_to(sizes: list[int], most: Column) -> Column:
        return explode(
            F.filter(lit(sorted(sizes)).cast("array<int>"), lambda size: size <= most)
        )

    return (
        addresses.withColumn("labels", up_to(labels, F.size(split("host", "[.]"))))
        .withColumn("length", up_to(lengths, length("path")))
        .selectExpr(
            "host",
            "path",
            "substring_index(host, '.', -labels) || left(path, length) AS expression",
        )
    )


def _with_digest(rows: DataFrame, expression: str, prefix_bytes: int) -> DataFrame:
    """Replace the expression by its ``digest`` and, as a number, the ``prefix`` of that."""
    hashed = rows.withColumn("digest", unhex(sha2(expression, 256))).drop(expression)
    return hashed.withColumn(
        "prefix",
        conv(F.hex(substring("digest", 1, prefix_bytes)), 16, 10).cast("bigint"),
    )


def _extract_url_part(group: int) -> Column:
    return coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
