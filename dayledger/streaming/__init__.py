"""Streaming jobs driven by delivery files landing in a folder."""
