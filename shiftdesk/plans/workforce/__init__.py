"""The interval data mart and related analyses: calls, forecasts and staffing per half-hour and skill."""
