"""Writers: Parquet (plain, ZSTD, partitioned), CSV, JSON and catalog tables."""
