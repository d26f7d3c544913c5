"""eventide: event and log analytics on Spark DataFrames, in batch and streaming.

Subpackages:
  sources    decode raw message tables (JSON, CSV, text) into typed rows
  functions  column expressions: log field extraction, slices, lookups, hashing
  operators  reusable DataFrame operators: ordered scans, top-k, range lookups, windows
  streaming  continuous forms: table replay, keyed upsert sinks, per-key state
  sinks      file, document, topic and positional-insert writers
  plans      end-to-end jobs, one function per job, each (spark, root) -> DataFrame
"""

__version__ = "0.1.0"


def _ship_with_tasks() -> None:
    """Send this package's functions and classes to Python workers by value.

    User-function jobs run code from this package inside executors; pickling it
    by value means executors need no installed copy of the package.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
