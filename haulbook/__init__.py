"""Mine production records, reports and forecasts on Apache Spark."""

__version__ = "0.1.0"
