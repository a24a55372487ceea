"""Schemas of the landed feeds. Timestamps are timezone-naive and represent UTC."""

FEED_SCHEMAS = {
    "clusters": """
        cluster_tag string, cluster_name string, deployment_env string, region string,
        account_name string, group_name string, min_size int, max_size int, desired_capacity int,
        old_instance_ids array<string>,
        balancer_members array<struct<instance_id: string, member_state: string>>,
        raw_config_sql string,
        settings array<struct<variable: string, setting_value: string, setting_type: string>>,
        schedules array<struct<label: string, schedule_status: string>>,
        protected_ts array<struct<record_id: string, ts_nanos: decimal(38,10)>>,
        exclusion_config array<struct<azs: array<string>, node_ids: array<bigint>, is_valid: boolean>>,
        doctor_output string
    """,
    "instances": """
        instance_id string, cluster_tag string, instance_type string, availability_zone string,
        instance_state string, private_ip string, launch_time timestamp_ntz,
        lifecycle_state string, health_status string,
        tags array<struct<tag_key: string, tag_value: string>>,
        volumes array<struct<
            volume_id: string, volume_type: string, size_gib: int, iops: int, throughput: int>>
    """,
    "nodes": """
        cluster_tag string, node_id bigint, address string, locality string,
        server_version string, build_tag string, started_at timestamp_ntz, updated_at timestamp_ntz,
        sql_conns int,
        stores array<struct<
            store_id: int, replicas: bigint, overreplicated: bigint, unavailable: bigint,
            underreplicated: bigint, applied_snapshots: bigint>>,
        crontab string, script_files array<string>
    """,
    "metric_samples": """
        cluster_tag string, node_id bigint, metric string, scrape_job string, ts timestamp_ntz,
        metric_value double, received_at timestamp_ntz
    """,
    "job_polls": """
        cluster_tag string, job_id bigint, polled_at timestamp_ntz, job_type string, status string,
        running_status string, error string, description string,
        high_water_timestamp decimal(38,10), finished timestamp_ntz, coordinator_id bigint
    """,
    "operations": """
        operation_id string, cluster_tag string, operation_type string, operator_name string,
        status string, created_at timestamp_ntz, updated_at timestamp_ntz,
        target_capacity int, target_version string, timeout_mins int,
        hydration_from timestamp_ntz, cpu_check_at timestamp_ntz, pause_from timestamp_ntz,
        resume_from timestamp_ntz, drain_from timestamp_ntz, mute_slugs string
    """,
    "check_attempts": """
        workflow_id string, cluster_tag string, check_type string, exec_time timestamp_ntz,
        step_status string, check_result string, check_output string
    """,
    "alerts": """
        alert_id bigint, fired_at timestamp_ntz, cluster_tag string, region string,
        description string, severity string
    """,
    "mute_rules": """
        slug string, rule_name string, rule_comment string,
        label_matchers array<struct<label: string, match_type: string, label_value: string>>,
        starts_at timestamp_ntz, ends_at timestamp_ntz
    """,
    "role_files": """
        bucket_name string, object_key string, deployment_env string, region string,
        account_name string, is_service boolean, content string, modified_at timestamp_ntz
    """,
    "db_roles": """
        cluster_name string, deployment_env string, region string, account_name string,
        role_name string, database_name string, certificate_path string,
        created_at timestamp_ntz, updated_at timestamp_ntz
    """,
    "api_pages": """
        page_id bigint, crawl_id bigint, endpoint string, account_name string, deployment_env string,
        region string, cluster_tag string, subject string, fetched_at timestamp_ntz,
        page_token string, http_status int, body string
    """,
}
