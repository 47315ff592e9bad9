"""Data quality checks and gates that detect issues before the data reaches a dashboard."""
