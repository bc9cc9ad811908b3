"""stockflow: keyed change streams and live inventory levels on Spark.

Topics of JSON records (stock counts, signed stock changes, running totals)
are read from Parquet topic folders, decoded with built-in functions, and
combined into per-(city, product) stock levels as batch DataFrame plans or as
restartable Structured Streaming jobs.
"""

from stockflow.session import get_session

__all__ = ["get_session"]
