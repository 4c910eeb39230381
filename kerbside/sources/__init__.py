"""Inputs: raw-table readers, file landing streams and saved feed payloads."""
