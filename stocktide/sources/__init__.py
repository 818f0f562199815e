"""Sources and sinks: Parquet tables, workbooks, SQL databases, the table store and reports."""
