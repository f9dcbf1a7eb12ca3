"""DataFrame operators: loaders, joins, aggregations, edits and audits."""
