"""Sources: table readers, the raw CSV line parser and catalog registration."""
