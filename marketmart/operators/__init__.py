"""Relational building blocks of the models: joins, aggregations, windows, series operators."""
