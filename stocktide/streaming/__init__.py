"""Streaming jobs that update tables as sheets, workbooks, orders and shipments arrive.

Rows may arrive months late and must still be counted, so no job drops late data with a watermark. Each
keeps one row per result key, and its result does not depend on batching, arrival order or restarts.
"""
