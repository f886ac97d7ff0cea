"""Readers and writers at the edges: landed Parquet, the message bus, the offset log."""
