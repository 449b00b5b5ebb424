"""Data access layer: tables, topics, payload decoders and the store."""
