"""Preparing text corpora for language-model training: filtering, deduplication, mixing,
packing, and the file formats around them. Every operator takes and returns DataFrames."""
