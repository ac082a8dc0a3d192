"""Data I/O: explicit schemas, file formats, scratch space and tables with upsert support."""
