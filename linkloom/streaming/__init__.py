"""Structured Streaming jobs that consume the fetch log and incrementally update result tables.

Rows can be duplicated or arrive weeks late, and each must be counted exactly once, so no job sets a watermark.
Each job keeps all of its state in its output directory and resumes from there when restarted.
"""
