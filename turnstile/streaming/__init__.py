"""Structured Streaming jobs over the booking request stream."""
