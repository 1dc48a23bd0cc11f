"""Batch jobs that combine operators, write tables to an output directory and report metrics."""
