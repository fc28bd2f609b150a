"""Corpus preparation for language model training: filtering, deduplication, tokenization and sharding.

Most operators take a DataFrame and return its rows, including duplicates, with result columns added. A result
column replaces an input column of the same name; all others pass through. Null text is treated as empty.
The jobs in :mod:`cartferry.llm.jobs` apply the operators to the tables of a corpus folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
