"""tidewell: keyed event-stream analytics on Spark.

Delimited ``word,timestamp,count`` lines and topic records become typed
records; the library sums them over event-time and count windows, revises
window results when late data arrives, keeps per-key running totals with a
queryable history, and resumes streams from checkpoints and stored offsets.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code serves batch tables and Structured Streaming
micro-batches.
"""

import sys

from pyspark import cloudpickle

# Python functions handed to Spark (state functions, grouped maps) are shipped
# by value, so executors run them without having this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

from tidewell.session import build_session, scratch_root, fresh_dir

__all__ = ["build_session", "scratch_root", "fresh_dir"]
