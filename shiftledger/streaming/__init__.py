"""Structured Streaming versions of the batch jobs, reading files from a landing folder.

Terminals upload days late and their clocks can be years off, so no watermark is safe, and without one Spark's
state store would grow unbounded. Each stream therefore keeps its state in its target table: every micro-batch
is aggregated independently and then merged into the few files that it affects.
"""
