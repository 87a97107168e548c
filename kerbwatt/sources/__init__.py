"""Readers and writers for tables, spreadsheets, CSV files and databases."""
