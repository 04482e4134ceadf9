"""Batch jobs that build the processed folder and keep it up to date."""
