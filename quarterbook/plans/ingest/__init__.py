"""Jobs that discover, extract and consolidate source files."""
