"""Writers: staging CSV, published CSV, Parquet stores, relational tables, the log."""
