"""Transit trip analytics on Spark: from raw GPS logs and passenger counts to reports."""

__version__ = "0.1.0"
