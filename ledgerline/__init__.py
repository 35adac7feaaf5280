"""Spark-native checks and history keeping for table migrations.

The package is a set of pure functions from DataFrames to DataFrames:

* ``ledgerline.operators`` - reconciliation, version logs, duplicate loads,
  cleaning, positions, lookup enrichment, JSON flattening, type 2 history
  and row-count validation.
* ``ledgerline.sources`` - declared table schemas, CSV and workbook readers,
  the CSV writer and source/target folder pairs.
* ``ledgerline.functions`` - column expressions shared by the operators
  (number parsing, half-up division).
* ``ledgerline.plans`` - the end-to-end migration check and the batch jobs
  that read, compute and write.
* ``ledgerline.streaming`` - Structured Streaming versions of the jobs.

Operators never create a session, change settings, print or collect table
data; the caller's write or collect is the only action.
"""

__version__ = "0.1.0"
