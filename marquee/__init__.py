"""marquee: film-catalogue analytics on Apache Spark.

Scores rated titles with an order-dependent best-scores fold, resolves the
people credited on each title, combines both into title variants with
people, and publishes the results as snapshot tables, changelogs or keyed
JSON messages, in batch and with Structured Streaming.
"""

__all__ = ["params"]
