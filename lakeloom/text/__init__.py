"""Row-level text enrichment: sentiment, categories, flags, extraction, redaction and prompts."""
