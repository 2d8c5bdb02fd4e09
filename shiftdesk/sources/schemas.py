"""Schemas of all source tables. Timestamps are in head-office local time."""

ATTACHMENTS_TYPE = "array<struct<filename: string, content: binary>>"
_SNAPSHOT_SCHEMA = f"""
    fetched_at timestamp_ntz,
    issue struct<
        issuetype: struct<name: string>, status: struct<name: string, description: string>,
        summary: string, description: string, created: string, resolutiondate: string, assignee: string
    >,
    comments array<struct<author: string, body: string>>, attachments {ATTACHMENTS_TYPE}
"""

SCHEMAS = {
    "fact_queue": """
        queue_id bigint, date_id bigint, interval_id bigint, switch_id bigint,
        offered bigint, overflow_in bigint, abandoned bigint, answered bigint, answered_in_target bigint,
        talk_s bigint, after_call_s bigint, loaded_at timestamp_ntz
    """,
    "fact_plan": """
        skill_id bigint, date_id bigint, interval_id bigint, kind string, scenario int,
        calls double, talk_s double, after_call_s double,
        scheduled_m double, required_m double, required_with_shrinkage_m double
    """,
    "queue_skills": """
        skill_id bigint, queue_id bigint, skill_name string, region_id bigint, group_id bigint, target_skill_id bigint
    """,
    "bridge_time_zone": """
        date_id bigint, interval_id bigint, time_zone_code string,
        local_date date, local_interval int, interval_name string
    """,
    "incidents": """
        incident_id bigint, region string, service string, impact string,
        started_at timestamp_ntz, ended_at timestamp_ntz, affected_staff bigint, contact_count bigint,
        worst_sl double, worst_lcr double, description string, notes string, corrective_actions string
    """,
    "sheet_rows": "file_path string, sheet_name string, row_no int, cells array<string>",
    "messages": f"""
        message_id bigint, folder string, sent_at timestamp_ntz,
        sender_type string, sender_address string, sender_smtp string,
        recipients string, subject string, body string, attachments {ATTACHMENTS_TYPE}, is_request boolean
    """,
    "desk_rules": "seq bigint, list_name string, entry string, weight bigint",
    "issues": f"snapshot_id bigint, ticket_id string, {_SNAPSHOT_SCHEMA}",
    "mail_issues": f"snapshot_id bigint, ticket_id string, message_id bigint, {_SNAPSHOT_SCHEMA}",
    "ticket_archive": """
        ticket_id string, issuetype string, status string, summary string, description string,
        created date, resolutiondate date, assignee string, customer string, comments string
    """,
    "schedules": """
        schedule_id bigint, task_name string, customer string, system_name string, params string,
        recurrence string, weekdays array<string>, days_of_month array<int>, start_s int, end_s int, freq_s int
    """,
    "run_log": """
        task_name string, logged_at timestamp_ntz, worker string, status string,
        customer string, system_name string, error_text string
    """,
    "clock_ticks": "tick_id bigint, tick_at timestamp_ntz",
}
