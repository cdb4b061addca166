"""Structured Streaming jobs over the rating log read in arrival order.

Every job keeps its progress in a checkpoint folder and writes its results so
that a replayed micro-batch rewrites exactly what it wrote before: a stop at
any point followed by a restart loses nothing and counts nothing twice.
"""
