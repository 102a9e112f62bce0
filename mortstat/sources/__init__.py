"""Reading the register: Parquet extracts and range-partitioned JDBC reads."""
