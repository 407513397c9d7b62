"""Certificate processing, from file server ingestion to LLM extraction."""
