"""Structured Streaming jobs that incrementally update stored tables.

Late events are never dropped, and results do not depend on micro-batch boundaries.
"""
