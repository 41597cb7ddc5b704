"""Writing Parquet, CSV and JSON Lines datasets with explicit save modes."""
