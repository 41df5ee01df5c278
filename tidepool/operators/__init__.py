"""DataFrame-to-DataFrame operators. Each takes and returns DataFrames and leaves planning,
partitioning and pushdown to Catalyst; none collects data to the driver."""
