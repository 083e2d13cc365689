"""The analyses: functions from input DataFrames to a result DataFrame."""
