"""Data quality checks for workbooks, the region lookup and the fact tables."""
