"""Readers and writers: Parquet table folders, the raw trip file, pipe-delimited warehouse
files, table publishing and JDBC export."""
