"""Jobs: each reads a data folder's tables and returns or writes a result."""
