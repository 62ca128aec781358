"""Zones, table writes, partition replacement and keyed upserts."""
