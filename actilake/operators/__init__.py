"""DataFrame-to-DataFrame operators over samples, grids and segments."""
