"""Spark jobs that rank product sales from web logs and retail transaction files.

The package is organised the way a Spark job is built:

* ``functions`` - column expressions (parameter extraction, strict number parsing,
  log time parsing, CSV field splitting). They stay inside whole-stage codegen.
* ``sources`` - readers for the raw inputs: web log lines, retail CSV lines, saved
  ``key<TAB>total`` files, gzipped tar archives, plain and compressed text files.
* ``operators`` - ``DataFrame -> DataFrame`` building blocks (order items, revenue
  sums, top-k and rank labels, sessions, ordered scans, sketches, itemsets).
* ``sinks`` - writers for reports, key/total files, compressed text and catalog tables.
* ``plans`` - end-to-end jobs, one function per job taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ingest and revenue jobs.
"""

__all__ = ["functions", "sources", "operators", "sinks", "plans", "streaming"]
