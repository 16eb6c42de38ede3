"""Runnable jobs: each reads the raw tables from a folder and returns one query's result as a DataFrame."""
