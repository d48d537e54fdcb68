"""Structured Streaming versions of staging and curation."""
