"""Dataset definitions, readers and writers."""
