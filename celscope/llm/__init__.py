"""Operators that turn a text corpus into training data: filtering, deduplication, mixing and tokenising.

Nothing else in the library depends on this package. Row-wise operators add columns to their
input, replacing any with the same name. Operators that compare rows return a narrow table
of decisions, which a companion function applies to the documents.
"""

from pyspark import cloudpickle

import celscope

# Pickle the library by value so it ships with each task and need not be installed on the executors.
cloudpickle.register_pickle_by_value(celscope)
