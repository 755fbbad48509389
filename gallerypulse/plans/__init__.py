"""Batch jobs and reports. Each takes a session and its input tables and returns a DataFrame."""
