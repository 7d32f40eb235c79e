"""chainlens: Ethereum event-log ingestion and token analytics on Apache Spark.

Raw JSON-RPC logs become typed, 256-bit-safe transfer and swap tables that are
loaded incrementally and idempotently (batch or Structured Streaming), checked
against a second source, and summarised by dashboard queries. Every job is a
DataFrame transformation planned by Catalyst.
"""

__all__ = ["constants", "session"]
