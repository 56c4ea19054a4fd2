"""sources of the sales mart."""
