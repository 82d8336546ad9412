"""pulsekit: employee turnover and engagement analytics on Apache Spark.

The library reads the raw exports of a workplace happiness app (a roster,
happiness votes, comments and reactions to comments), cleans and resolves
them, and compares employees who quit with employees who stayed.  Every
analysis is a function that takes and returns lazy Spark DataFrames built
from built-in Spark SQL expressions, so the same code runs on a laptop or a
cluster.

Subpackages:

* ``pulsekit.sources``   - raw table schemas, readers and normalization
* ``pulsekit.functions`` - reusable column expressions (flags, ratios, dates)
* ``pulsekit.operators`` - reusable relational building blocks (status
  resolution, deterministic deduplication, cohorts, funnels, graphs,
  survival curves, keyed table storage)
* ``pulsekit.plans``     - the analyses themselves, one function per result
* ``pulsekit.streaming`` - incremental versions over streamed exports
"""

__version__ = "0.1.0"
