"""Writers: staged Parquet, catalog tables and views, CSV, JSON lines, event log."""
