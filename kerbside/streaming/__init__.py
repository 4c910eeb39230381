"""Incremental file ingestion and the always-on live request pipeline."""
