"""Table readers, and parsers that convert raw landed payloads into rows."""
