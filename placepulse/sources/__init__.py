"""Reading raw tables and lookups, checking their schemas, and storing and reading model tables."""
