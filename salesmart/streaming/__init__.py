"""streaming of the sales mart."""
