"""DataFrame-to-DataFrame operators: reshaping, rollups, quality checks, joins, LTTB."""
