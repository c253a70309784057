"""PySpark jobs that migrate a charity's legacy data to a CRM and record its donations."""

__version__ = "0.1.0"
