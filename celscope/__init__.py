"""Catalogue and audience analytics for animated titles, on PySpark."""

from celscope.jobs.catalog import load_catalog, read_catalog
from celscope.operators.enrich import enrich_catalog
from celscope.operators.selection import Filters, select_titles
from celscope.rules import FeatureRules
from celscope.session import get_session
from celscope.sources.publication import Publication

__all__ = [
    "FeatureRules",
    "Filters",
    "Publication",
    "enrich_catalog",
    "get_session",
    "load_catalog",
    "read_catalog",
    "select_titles",
]
