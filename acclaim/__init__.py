"""Review analytics and product classification on Apache Spark."""
