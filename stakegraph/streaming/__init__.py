"""Structured Streaming jobs that incrementally update stored tables.

None of them uses a watermark: a register must accept arbitrarily late data, and results must not depend on
arrival order, micro-batch boundaries or restarts.
"""
