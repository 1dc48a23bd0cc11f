"""Readers and writers for ZIP exports, GPX documents, CSV files and stored tables."""
