"""vitrine: retail sales analytics on Spark.

Loads and validates customer, catalogue and purchase tables, scores customers by
recency, frequency and monetary value (RFM), adds monthly weather to sales and
builds the revenue reports and dashboard datasets of a fashion retailer.

Every operator takes and returns Spark DataFrames and uses built-in Spark SQL
functions, so the work stays distributed and inside whole-stage code generation.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
