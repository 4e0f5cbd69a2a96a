"""Load the catalogue from CSV into a table shared by all reports."""

from pyspark.sql import DataFrame, SparkSession

from celscope.jobs.refresh import CATALOG_STATE, read_refreshed_catalog
from celscope.operators.enrich import enrich_catalog
from celscope.rules import DEFAULT_FEATURE_RULES, FeatureRules
from celscope.schema import CATALOG_COLUMNS
from celscope.sources.csv_files import read_csv_inputs
from celscope.sources.publication import Publication, publish_table
from celscope.sources.workspace import unit_of_work

CATALOG = "catalog"


def load_catalog(
    spark: SparkSession,
    input_dir: str,
    output: str,
    multiline: bool = True,
    rules: FeatureRules = DEFAULT_FEATURE_RULES,
) -> DataFrame:
    """Validate, join, clean and enrich ``details.csv`` and ``stats.csv``, and publish the result.

    A missing file or column, a malformed file or a duplicate key fails the job before anything is published.
    """
    with unit_of_work():
        details, stats = read_csv_inputs(spark, input_dir, multiline)
        # Sort-merge join, since stats grow with the catalogue. The shuffle also parallelises enriching an unsplittable file.
        return publish_table(
            enrich_catalog(details, stats.hint("merge"), rules=rules), output, CATALOG
        )


def read_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Read the enriched catalogue published at the location by a full load or an incremental refresh."""
    store = Publication(spark, location)
    if store.has(CATALOG_STATE.name):
        return read_refreshed_catalog(store).select(*CATALOG_COLUMNS)
    return store.read(CATALOG)
