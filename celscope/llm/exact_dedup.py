"""Exact copies, found by a 128-bit hash and confirmed byte for byte. Only built-in functions are used.

The first pass shuffles hashes alone. A text whose hash is unique is settled by that. Only the others
are grouped again, by their bytes, so a collision can never merge different texts. All grouping is
aggregation, so each task reduces even a huge group of copies to one row before the shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    length,
    lit,
    md5,
    min_by,
    replace,
    sha2,
    struct,
    unhex,
)

from celscope.llm.tables import join_key_table
from celscope.operators.skew import skew_aware_join
from celscope.sources.workspace import materialize

_WHITE_SPACE = " \t\n\v\f\r"


def md5_bytes(content: Column) -> Column:
    return unhex(md5(content))


@dataclass(frozen=True)
class DedupRule:
    """When texts are equal, and which of their rows stays.

    A null text is empty. The row with the smallest ``doc_id`` stays, a null id counting as the largest;
    with ``prefer_longest``, the most code points in the original text come before that.
    """

    ignore_white_space: bool = False
    prefer_longest: bool = False
    content_hash: Callable[[Column], Column] = md5_bytes

    def describe(self, docs: DataFrame) -> DataFrame:
        """Each ``row`` with its ``doc_id``, the ``content`` compared, its ``hash`` and a ``rank``; the least stays."""
        text = coalesce(col("text").cast("string"), lit(""))
        ignored = _WHITE_SPACE if self.ignore_white_space else ""
        content = reduce(
            lambda rest, character: replace(rest, lit(character)), ignored, text
        )
        shortness = -length(text) if self.prefer_longest else lit(0)
        rank = struct(
            shortness.alias("shortness"), isnull("doc_id").alias("unnamed"), "doc_id"
        )
        return docs.select(
            struct("*").alias("row"),
            "doc_id",
            content.cast("binary").alias("content"),
            rank.alias("rank"),
        ).withColumn("hash", self.content_hash(col("content")))


def find_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """For every row: ``doc_id``, the ``keep_id`` of its group, ``group_size``, ``kept`` and ``text_sha256``.

    ``kept`` says that the row has the id and rank of the one that stays, so a row that is repeated whole
    is ``kept`` each time. Other columns of ``docs`` are ignored, and an empty table gives no rows.
    """
    rows = rule.describe(docs).withColumn("text_sha256", sha2("content", 256))
    size = count("*").alias("group_size")
    firsts = (F.min(name).alias(name) for name in ("doc_id", "text_sha256"))
    hashes = materialize(rows.groupBy("hash").agg(size, *firsts))
    alone = hashes.filter("group_size = 1").selectExpr(
        "doc_id", "doc_id AS keep_id", "group_size", "true AS kept", "text_sha256"
    )

    repeated = hashes.filter("group_size > 1").select("hash")
    suspects = materialize(
        _join_on_hash(rows.select("hash", "content", "rank"), repeated, "left_semi")
    )
    groups = materialize(
        suspects.groupBy("hash", "content").agg(size, F.min("rank").alias("best"))
    )
    compared = skew_aware_join(
        suspects, groups, ["hash", "content"], "inner", ["rank"]
    ).selectExpr(
        "rank.doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "rank = best AS kept",
        "sha2(content, 256) AS text_sha256",
    )
    return alone.unionByName(compared)


def drop_exact_duplicates(docs: DataFrame, rule: DedupRule = DedupRule()) -> DataFrame:
    """Exactly one row of each group of equal texts, with its columns as they were, even if rows tie."""
    rows = rule.describe(docs)
    repeated = materialize(
        rows.groupBy("hash").count().filter("count > 1").select("hash")
    )
    winners = (
        _join_on_hash(rows, repeated, "left_semi")
        .groupBy("hash", "content")
        .agg(min_by("row", "rank").alias("row"))
    )
    return (
        _join_on_hash(rows, repeated, "left_anti")
        .select("row")
        .union(winners.select("row"))
        .select("row.*")
    )


def _join_on_hash(rows: DataFrame, hashes: DataFrame, how: str) -> DataFrame:
    return join_key_table(rows, hashes, ["hash"], how, spread_by=["rank"])
