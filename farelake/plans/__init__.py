"""Batch jobs that build and maintain the lakehouse layers, from the raw area to the serving tables."""
