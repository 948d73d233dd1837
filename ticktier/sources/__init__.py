"""Feeds in, tables out: readers, validated ingestion, generators and writers."""
