"""DataFrame-in, DataFrame-out operators of the rental analytics pipeline."""
