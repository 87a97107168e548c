"""Spark jobs for regional statistics on public vehicle chargers and plug-in vehicles."""

__version__ = "0.1.0"
