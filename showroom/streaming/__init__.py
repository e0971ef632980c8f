"""Continuous lead intake with Structured Streaming."""
