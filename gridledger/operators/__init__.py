"""DataFrame -> DataFrame operators: cleaning, deduplication, history, joins, checks."""
