"""Job definitions. Each job takes a SparkSession and its input, and returns its result as a DataFrame."""
