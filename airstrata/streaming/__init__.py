"""Continuous ingestion with Structured Streaming.

Flights and readings can arrive months late and must not be dropped, so these streams do not use
watermarks. Results are stored in warehouse tables, and each micro-batch is applied exactly once.
"""
