"""Structured Streaming jobs that incrementally update stored tables.

Fixes can arrive weeks late and must still be counted, so no job sets a watermark. The final table contents
are independent of arrival order, batch sizes and restarts.
"""
