"""Text corpus preparation for language-model training: extraction, filtering, deduplication, packing and export."""
