"""DataFrame transformations that never process an entire table or large group in a single task."""
