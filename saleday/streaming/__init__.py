"""Structured Streaming jobs that incrementally update stored tables.

Order lines can arrive days late and must still be counted, so no job uses a watermark. Results
are independent of micro-batch order and boundaries. State that grows with the catalogue is kept
in Spark's state store or the result table; state that grows with order volume is kept in tables.
"""
