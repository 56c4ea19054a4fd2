"""functions of the sales mart."""
