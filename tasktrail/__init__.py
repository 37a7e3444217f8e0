"""tasktrail: a task-scoped crawl, file-ingest and search service as Spark jobs.

A person works on a *task*; the pages they visit and the files they upload
become documents of that task, searchable only within it.  The package turns
the raw feeds of such a service (crawl request lines, polled activity logs,
web-form submissions, file events, page snapshots, search requests) into a
keyed document store, a term index and ranked search hits.

Layout:

* ``functions`` - column expressions shared by every job (tokens, URL keys,
  Bloom positions, JSON field access).
* ``sources``   - table readers, declared stream schemas, HTML file reading.
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - whole batch jobs over a folder of Parquet tables.
* ``streaming`` - Structured Streaming jobs over the same operators.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python steps (the HTML flattener, MinHash signatures) are shipped to the
# executors by value, so workers need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
