"""Clickstream attribution on Spark.

Daily drops of JSON event envelopes are flattened into a typed table
partitioned by run date, each visitor's latest event is kept, referrers are
classified into traffic sources by ordered rules, and the sources are ranked
by visitors.  Every stored day is followed by data-quality checks.
"""

__version__ = "0.1.0"
