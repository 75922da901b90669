"""DataFrame transformations: each operator takes DataFrames and returns one."""
