"""ETL jobs and data quality checks for each warehouse layer."""
