"""Structured Streaming loads: drops arrive as files and micro-batches merge them."""
