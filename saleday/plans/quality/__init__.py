"""Input data quality checks, and audits of rows the report includes, drops or double-counts."""
