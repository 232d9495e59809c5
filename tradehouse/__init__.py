"""A customs and foreign-trade warehouse on Apache Spark."""
