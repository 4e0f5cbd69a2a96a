"""Helpers for building small test corpora. All texts, names and numbers in these tests are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from celscope.llm.queries import get_reference_sql
from tests.support import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "hash",
    "content",
    "rank",
    "key",
    "count",
    "copies",
    "document",
    "n_tokens",
    "_salt",
    "a.b",
)


def make_corpus_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from the rows, with extra columns that operators must ignore and leave unchanged."""
    return (
        make_df(spark, schema, rows)
        .coalesce(2)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))
    )


def generate_text(
    rng: random.Random, num_words: int, prefix: str = "w", vocabulary: int = 5000
) -> str:
    return " ".join(f"{prefix}{rng.randrange(vocabulary)}" for _ in range(num_words))


def run_corpus_sql(data_dir: Path, query_name: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.read_parquet(str(data_dir / f"{name}.parquet")).create_view(name)
        return pa.table(conn.sql(get_reference_sql(query_name)))


def compute_roc_auc(
    positive_scores: Iterable[float], negative_scores: Iterable[float]
) -> float:
    """Return the area under the ROC curve."""
    return np.greater.outer(
        np.array(list(positive_scores)), np.array(list(negative_scores))
    ).mean()
