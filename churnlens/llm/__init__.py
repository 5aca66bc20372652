"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface; `queries` holds
the published queries that apply them to the tables of a data folder.
"""

import sys

from pyspark import cloudpickle

# Functions go to the executors with their code, so these don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
