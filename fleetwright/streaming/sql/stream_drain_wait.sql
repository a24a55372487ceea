SELECT * FROM {{connection_drain_wait}}
