"""Document search: text extraction, chunking, indexing, and keyword and vector ranking."""
