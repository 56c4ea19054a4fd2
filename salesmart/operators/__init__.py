"""operators of the sales mart."""
