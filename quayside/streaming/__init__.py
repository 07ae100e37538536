"""Structured Streaming jobs over order lines as they arrive.

Sources read a landing folder that receives order-line files in arrival
order.  Aggregating jobs run in update mode and hand each micro-batch's
changed groups to an ``UpdateTable``; final days are appended to a Parquet
file sink, and distinct lines to one folder per batch.  Progress and operator state live in each query's
checkpoint folder on shared storage, so a stopped query restarts where it
left off without losing or repeating rows.
"""
