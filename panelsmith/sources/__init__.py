"""Readers and writers for the price feed, security master, market index and range catalog."""
