"""Table operators: DataFrame-to-DataFrame transformations that do not read or write paths."""
