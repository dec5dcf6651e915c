"""Daily back-office jobs for a manager of pooled funds, on Apache Spark."""

__version__ = "0.1.0"
