"""Publish tables to a relational database and to directories partitioned by quarter."""
