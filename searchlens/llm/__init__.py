"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the job that runs it over a
folder of tables: URL filters, secret scans, byte-pair encoding and decoding,
repeated lines, licence scans, near-duplicate documents (by MinHash and by
SimHash), exact top-k vector search, token counts, repetition-based quality rules,
mixing of sources, importance resampling, and hard negatives.
Nothing outside this package imports it.
"""

import sys

from pyspark import cloudpickle

# Send the code of this package along with each job, so that workers need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
