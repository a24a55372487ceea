SELECT * FROM {{changefeed_wait_outcomes}}
