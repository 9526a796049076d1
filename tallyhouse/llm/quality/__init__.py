"""Rule-based filters and learned scores for document quality."""
