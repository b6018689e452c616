"""Read source tables with their declared schemas and write results as Parquet."""
