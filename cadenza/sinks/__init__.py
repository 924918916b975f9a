"""Writers: Parquet datasets, quoted CSV, bucketed and key-sliced tables, JDBC, table loads."""
