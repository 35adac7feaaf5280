"""Table schemas and readers and writers: Parquet tables, headed CSV,
.xlsx workbooks and source/target folder pairs."""
