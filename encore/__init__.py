"""encore: sales and customer analytics for a digital music store, on Spark.

Every operator is a lazy function from DataFrames to a DataFrame built from
Spark's own relational operators, so Catalyst prunes columns, pushes filters
into the Parquet scan and picks join strategies with measured sizes (AQE).
"""

from encore.sources.store import StoreTables, load_store

__all__ = ["StoreTables", "load_store"]
