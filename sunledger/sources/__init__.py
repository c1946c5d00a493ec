"""Reading and writing tables: Parquet inputs, CSV files, cubes, published versions."""

from sunledger.sources.tables import read_table

__all__ = ["read_table"]
