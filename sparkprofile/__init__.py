"""Distributed data profiling on Spark.

Profiles flat concept tables (row counts, value and pair histograms, numeric
statistics, top values), nested document collections (schemas, entity totals,
annotator instrumentation), prepares input by compacting part files, runs
configured suites as one dated run and keeps a partitioned history of results
that can be looked up and compared.

Every operator takes and returns Spark DataFrames; no data rows pass through
Python on the driver.
"""

__version__ = "0.1.0"
