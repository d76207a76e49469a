"""Claims analytics on Spark: data quality, dashboard marts and readmission risk."""

__version__ = "0.1.0"
