"""Clean, gap-fill, aggregate and analyse weather-station readings on Apache Spark."""

__version__ = "0.2.0"
