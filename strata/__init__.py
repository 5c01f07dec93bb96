"""strata: a layered (bronze, silver, gold) sales warehouse built on Spark DataFrames.

Subpackages:

* ``functions``  column-level cleansing rules (trim, decode, date parsing, measure repair)
* ``operators``  reusable DataFrame operators (lookups, anti joins, top-1 per key,
  validity windows, dense surrogate keys, data-quality checks)
* ``sources``    comma-separated extracts in, layer tables out (staged full refresh)
* ``streaming``  incremental, exactly-once ingestion of arriving extract files
* ``plans``      the sales warehouse itself: schemas, code tables, silver cleansing,
  the gold star schema, reports, quality checks and load jobs
"""

__version__ = "0.1.0"
