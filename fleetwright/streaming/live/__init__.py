"""Event-time streaming queries that report open waits, timeouts and confirmed breaches.

Each tracks the maximum event time in its input feed and takes a ``lateness`` threshold: rows within that delay
are processed, and older ones may be dropped. This lets the queries keep everything they need in Spark's state
store and evict it once it can no longer affect results, so micro-batch cost does not grow over time.
"""
