"""Pipelines (bronze, silver), reports and the jobs that run them."""
