"""Structured Streaming jobs that incrementally update silver tables and marts from raw rows.

Arbitrarily late data is still processed, so no job sets a watermark. Each job produces the same
final tables regardless of arrival order, micro-batch boundaries, or restarts.
"""
