"""Near-duplicate document removal and cross-document passage deduplication."""
