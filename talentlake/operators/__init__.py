"""Operators of the lake: cleaning, aggregation, keys, warehouse and serving."""
