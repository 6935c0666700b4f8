"""Sources: declared-schema readers for tables, CSV exports and event envelopes."""
