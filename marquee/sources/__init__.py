"""Sources: archive tables and raw topic messages."""
