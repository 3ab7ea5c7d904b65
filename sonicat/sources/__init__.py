"""Reading and writing: Parquet inputs and typed tables, all-or-nothing publishing,
delimited dumps and JSON documents under bad-line budgets, XML dumps and
positional schema inference."""
