"""Structured Streaming jobs that incrementally update stored tables.

Stations can upload weeks late and those rows must still be processed, so a watermark could never
evict state. These jobs therefore keep no state in executor memory. Each micro-batch reads only the
stored days or stations it affects and commits its changes under its batch ID, so replaying a batch
after a restart is a no-op.
"""
