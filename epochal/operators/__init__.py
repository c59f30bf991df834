"""DataFrame operators that the named queries are built from."""
