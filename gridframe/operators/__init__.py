"""DataFrame operators: projections, joins, aggregations, windows and set operations."""
