"""DataFrame -> DataFrame operators. Each takes and returns DataFrames and
leaves planning to Catalyst; none collects data to the driver."""
