"""turnstile: Spark-native analytics for a theme-park star schema.

The package turns the raw park tables (calendar, guests, tickets, attractions,
visits, purchases and ride events) into clean tables, data-quality audits,
guest features and attendance / spend reports.  Every operator is a lazy
``DataFrame -> DataFrame`` function built from Spark's own relational
operators, so the same code runs on a laptop and on a large cluster.

Layout:

* ``turnstile.functions`` - column expressions (money parsing, text cleaning,
  clock times, exact rounding, bins).
* ``turnstile.sources`` - table schemas, readers and writers.
* ``turnstile.operators`` - reusable DataFrame operators.
* ``turnstile.plans`` - jobs that read the star tables from a folder and
  produce one result each, plus the preparation jobs that write clean tables.
* ``turnstile.streaming`` - incremental and Structured Streaming loaders.
"""

__version__ = "0.1.0"
