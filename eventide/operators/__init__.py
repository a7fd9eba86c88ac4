"""DataFrame operators: transforms, windows, ranking, joins, running
aggregates, lateness, keyed state, partition layout and user functions."""
