"""Resumable Structured Streaming jobs for data cleaning and auditing."""
