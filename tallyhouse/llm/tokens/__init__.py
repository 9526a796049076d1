"""Token counting, encoding and packing."""
