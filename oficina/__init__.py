"""PySpark jobs for industrial maintenance data.

Loads JSON landing files into staging tables, keeps one version of each record, builds the
downtime, cost and technician marts with their data-quality checks, and turns file-arrival
events into load triggers. See ``oficina.jobs`` for runnable jobs.
"""

__version__ = "0.1.0"
