"""paddock: a Spark-native analytics engine for a motor-racing results archive.

It loads dated feed drops into typed processed tables, keeps them current
with partition-wise upserts and point-in-time history, and derives race
results, season standings and long-run dominance reports from them, using
only the DataFrame and Spark SQL APIs.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
