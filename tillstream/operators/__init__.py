"""Operators: functions from DataFrames to a DataFrame, shared by batch jobs and streams."""
