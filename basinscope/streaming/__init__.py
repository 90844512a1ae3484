"""Structured Streaming jobs that incrementally update stored tables.

No job uses a watermark, because releases and entire historical years can arrive months late and must be included.
"""
