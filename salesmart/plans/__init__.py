"""plans of the sales mart."""
