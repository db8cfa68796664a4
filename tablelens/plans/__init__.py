"""Ready-made jobs over the retail-banking tables.

Each job is a function ``job(spark, base)`` that reads the tables it needs
from folder ``base`` (``<base>/<table>.parquet``) and returns a DataFrame.
Jobs that write tables take an output folder as well.
"""
