"""Table-to-table operators: lazy ``DataFrame -> DataFrame`` functions."""
