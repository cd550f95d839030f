"""Preparing a text corpus for training language models: filter, deduplicate, mix, shard and format."""

import sys

from pyspark import cloudpickle

# Task functions travel to the executors with their code, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
