"""Streaming ingest of landed feed files into the raw tables."""

__all__ = [
           ]
