"""Jobs over named tables: each function takes (spark, root) where `root` is the folder holding
the input tables, reads what it needs and returns the result DataFrame. The module-level
`*_SQL` constants state the same results in DuckDB SQL over views named like the tables; the
tests compare the two."""
