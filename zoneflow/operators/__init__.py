"""DataFrame -> DataFrame operators: spatial joins, aggregations, windows."""
