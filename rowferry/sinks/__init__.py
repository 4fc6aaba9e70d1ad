"""Writers for CSV exports, Parquet tables and key-value stores."""
