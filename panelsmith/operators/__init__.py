"""DataFrame-to-DataFrame operators of the research pipeline."""
