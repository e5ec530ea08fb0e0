"""Structured Streaming: score order events and aggregate risk per event-time window."""

__all__ = []
