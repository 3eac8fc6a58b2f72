"""Incremental maintenance of the curated panel and the residual panel from a
stream of price deliveries."""
