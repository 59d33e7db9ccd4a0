"""Reports, loads, the daily run and the named queries over the feed tables."""
