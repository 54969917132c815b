"""Read-only analytics for production, fleet, assays, anomalies, forecasts and data quality."""
