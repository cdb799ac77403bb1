"""Jobs that update tables incrementally instead of rebuilding them from the full history."""
