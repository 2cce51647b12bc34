"""Data I/O: text and JSON loaders, text reports, and warehouse table storage."""
