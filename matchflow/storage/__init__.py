"""Storage for job output: atomically committed folders and the Parquet tables built on them."""
