"""ridelake: batch and streaming analytics for taxi-trip feeds on Apache Spark.

Raw yellow, green and for-hire feeds are typed into bronze tables, cleaned and
enriched into silver tables, and summarised into ride-count reports. Every step
is a DataFrame transformation built from Spark's own functions, so Catalyst
plans it and the work spreads over the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
