SELECT * FROM {{check_retry_state}}
