SELECT * FROM {{hydration_wait}}
