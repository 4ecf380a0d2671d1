"""Prepare text corpora for training language models: filter, deduplicate, score, mix and archive.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Null text is treated as an empty
string. Other columns are passed through or ignored, and any that share a name with an output
column are overwritten.
"""

from pyspark import cloudpickle

import reachcast

# Pickle this package by value so executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(reachcast)
