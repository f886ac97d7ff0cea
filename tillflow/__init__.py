"""tillflow: retail transaction analytics on Spark, in batch and as streams.

The library decodes JSON transaction messages from a message bus, lands them in
checkpointed Parquet, keeps event-time windowed revenue per category, and
computes the KPIs, breakdowns, top lists, dashboard panels and Markdown report
of a retail shop. Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions, so Catalyst plans it and it runs unchanged on a
laptop or a large cluster.
"""

__version__ = "0.1.0"
