"""Structured Streaming jobs that update tables incrementally as export files arrive.

Events can arrive days late and out of order, and none may be dropped, so no job sets a watermark.
Results depend only on the events received, not on arrival order, micro-batch boundaries or restarts.
"""
