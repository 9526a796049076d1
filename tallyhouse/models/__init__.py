"""Model-based reports: recommendations, forecasts, segments and alerts."""
