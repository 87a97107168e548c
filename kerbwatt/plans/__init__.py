"""Batch jobs, grouped by domain.

Each module defines DataFrame transformations alongside the jobs that use them. Jobs take
``(spark, data_dir)`` and read their input tables from that directory. Jobs that write tables
also take ``target``, the output directory.
"""
