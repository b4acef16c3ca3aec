"""Jobs that compose the operators and persist their results to a store."""
