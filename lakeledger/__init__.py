"""lakeledger: sales ETL and analytics on Spark.

The library lands raw sales records, validates and enriches them, splits
valid rows from quarantined ones, publishes partitioned Parquet tables and
summaries, and answers reporting, customer, data-quality and storage
questions over them.  Every operator is a plain DataFrame function, so
Catalyst plans, prunes and distributes all of the work.
"""

__version__ = "0.1.0"
