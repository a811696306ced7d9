"""DataFrame operators of the fraud pipeline, grouped by kind."""
