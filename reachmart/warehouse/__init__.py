"""Star schema table definitions and loaders that store them as Parquet tables in the Spark catalog."""
