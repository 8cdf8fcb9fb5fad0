"""DataFrame-to-DataFrame operators: deduplication, joins, keyword matching, metrics, graphs."""
