"""Jobs over a folder of pulse tables: read-only analytics, table changes and models."""
