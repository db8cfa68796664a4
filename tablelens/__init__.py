"""tablelens: exploratory analysis of large tables on Spark.

The package is a set of plain functions over ``pyspark.sql.DataFrame``:

* ``tablelens.sources``   - readers, writers and parsers for raw feeds.
* ``tablelens.functions`` - Column helpers with explicit missing-value rules.
* ``tablelens.operators`` - profile, clean, join, aggregate, reshape, order,
  window and chart-data operators.
* ``tablelens.plans``     - ready-made jobs over the retail-banking tables.
"""

__version__ = "0.1.0"
