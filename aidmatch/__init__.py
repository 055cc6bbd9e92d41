"""Match free-text user profiles to welfare schemes with Apache Spark."""

__version__ = "0.1.0"
