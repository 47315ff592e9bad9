"""Models fitted to the sales data: predictions, forecasts, segments and recommendations."""
