"""Output sinks: Parquet tables with atomic commits, and JSON Lines exports."""
