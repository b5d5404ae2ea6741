"""pitwall: batch and streaming analytics for motor-racing feeds on Apache Spark.

Raw feed deliveries (dated CSV and JSON drops, or landed tables that carry a
``file_date`` column) are conformed into a processed layer, refreshed per race,
and turned into race results, season standings and dominance reports. Every
job is a plain DataFrame function so Catalyst plans it and the same code runs
on a laptop or a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
