"""Corpus pipeline: toxicity filtering, exact and near deduplication, language mixing and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the data directory whose labelled documents train the classifiers. All stages but the last preserve
their input columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from celscope.llm import bpe, exact_dedup, jaccard, mixing, queries, toxicity
from celscope.llm.tables import read_corpus
from celscope.sources.workspace import materialize, unit_of_work


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the toxicity classifier chain rejects. Those with null or empty text are kept."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_chain(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by lowest id.

    Null text is treated as empty.
    """
    return exact_dedup.drop_exact_duplicates(docs, queries.DEDUP_RULE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles.

    Rows with blank text or a null id are kept.
    """
    return jaccard.drop_near_duplicates(docs, similarity=0.8, words=5)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the target language mixture. Each may be dropped, kept once or repeated."""
    return mixing.resample(docs, queries.compute_language_rates(spark, docs, sf_dir))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ids and flag whether they decode back to it. Null text yields no tokens."""
    encoded_df = bpe.encode_texts(docs, bpe.ByteBpe.from_file(), round_trip=True)
    return encoded_df.selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_tokens",
        "token_ids",
        "decoded = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard", drop_near_copies),
    ("mixing", mix_languages),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the checkpoint directory."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        with unit_of_work():
            docs = materialize(stage(spark, docs, sf_dir), outlive_unit=True)
    return docs
