"""Raw sources: declared schemas, readers and atomic table publication."""
