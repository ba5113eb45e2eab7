"""Writers: year-partitioned Parquet, versioned table replacement, audit and landing files,
the append-only observations table and published marts."""
