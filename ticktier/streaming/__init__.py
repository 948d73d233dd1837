"""Structured Streaming jobs: file-fed ingestion that keeps tiers and charts current."""
