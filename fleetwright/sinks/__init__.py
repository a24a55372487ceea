"""Sinks for job output: keyed tables, outboxes and exports."""
