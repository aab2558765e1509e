"""curato: Spark jobs that turn raw event and customer batches into curated tables.

The library is a set of DataFrame-to-DataFrame functions (``functions``,
``operators``), readers and writers (``sources``), whole jobs built from them
(``plans``) and incremental jobs on Structured Streaming (``streaming``).
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
