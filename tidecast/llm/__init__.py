"""Corpus preparation for language-model training: cleaning, de-duplication,
private-data spans, tokenising, packing, training order and vector search."""
