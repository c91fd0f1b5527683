"""Models trained on the star schema: segments, churn, returns, forecasts and recommendations."""
