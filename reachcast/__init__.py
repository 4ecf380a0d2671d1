"""Campaign audience targeting on Spark.

The package trains models that predict message opens, runs batch and streaming scoring, selects
the top-scoring fraction of customers and measures the resulting lift.
"""

__version__ = "0.1.0"
