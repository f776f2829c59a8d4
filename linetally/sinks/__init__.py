"""Writers for sorted text lines, record lines and Parquet tables."""
