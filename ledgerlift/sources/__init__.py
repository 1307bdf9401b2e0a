"""Reading and writing ledger data: Parquet tables, CSV files, stored tables."""
