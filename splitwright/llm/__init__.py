"""Operators for preparing text corpora and embeddings: deduplication, language, quality,
licence scans, tokenisation, sharding, packing and exact vector search."""
