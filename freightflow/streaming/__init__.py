"""Structured Streaming versions of the waybill jobs."""
