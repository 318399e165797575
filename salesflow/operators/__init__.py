"""DataFrame operators: aggregation, deduplication, ordered windows, joins,
warehouse modelling, change capture and sketches."""
