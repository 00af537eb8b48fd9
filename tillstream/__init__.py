"""tillstream: order-stream analytics on Spark DataFrames, SQL and Structured Streaming.

Cafe orders arrive as a keyed log (one JSON order per record). The library decodes,
validates and enriches them, routes rejects to a dead-letter output, and derives the
analytics and health measures a data team runs on top: lifetime statistics per customer,
running spend and one-time VIP alerts, tumbling-window counts and revenue, per-category
revenue, high-value feeds, consumer lag and dead-letter depth.

Every operator is a function from DataFrames to a DataFrame. Batch jobs and streaming
queries share the same operators; reading and writing stay at the edges
(``tillstream.sources`` and ``tillstream.plans``).
"""

__all__ = ["schemas"]
