SELECT * FROM {{alert_suppression}}
