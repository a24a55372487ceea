SELECT * FROM {{cpu_breach_series}}
