"""ledgerline: audited batch loading and sales analytics on Apache Spark.

The library imports landing CSV files into staged Parquet tables, audits them,
publishes a load only when every check passes, and builds sales marts
(revenue per product, top suppliers, language-model product tags) as
DataFrame jobs that scale with the cluster.

Layout:

* ``sources``   - reading input tables and landing files (routing, CSV parsing).
* ``functions`` - column expressions shared by several jobs.
* ``operators`` - DataFrame -> DataFrame building blocks (marts, audits, ...).
* ``plans``     - jobs that read tables, compose operators and write loads.
* ``streaming`` - Structured Streaming versions of the feed jobs.
"""

__version__ = "0.1.0"
