"""Streaming queries that incrementally update result tables from the feeds.

Most converge to exactly the result of the equivalent batch query, even with late or out-of-order rows,
so they use no watermark. Those in ``live`` limit the allowed lateness in exchange for bounded state.
"""
