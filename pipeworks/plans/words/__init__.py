"""Word aggregation jobs over the ``documents`` table."""
