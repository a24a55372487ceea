"""Cluster monitoring during maintenance: CPU load, changefeed lag, and waits between maintenance steps."""
