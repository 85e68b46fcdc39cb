"""Preparation of text corpora for language-model training.

One module per operator; :mod:`ledgerloom.llm.queries` applies each to the tables of
a corpus folder (``documents``, ``benchmark``, ``labels``).
"""

import sys

from pyspark import cloudpickle

# The functions that run inside tasks travel with the job, so executors need no
# installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
