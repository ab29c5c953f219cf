"""Table operators: DataFrame in, DataFrame out, written with built-in Spark functions."""
