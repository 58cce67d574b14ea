"""skyfold: sensor statistics on Spark.

Strictly decodes JSON sensor messages landed from a message bus, keeps each
metric's latest reading and cumulative mean, and routes the results to result
topics and document collections.  Every job is a DataFrame plan, shared by
batch backfills and checkpointed Structured Streaming queries.
"""

__version__ = "0.1.0"
