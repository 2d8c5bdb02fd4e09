"""A deliberately dirty copy of the sample tables, with injected nulls, duplicates and one hot key per table."""

from tests.support.frames import database

# Per table: the hash key (rows that share it must remain duplicates of each other), the non-nullable columns,
# whether duplicates are allowed, and the column to skew by assigning its most frequent value to a third of the rows.
_CORRUPTION_SPECS = {
    "fact_queue": (
        "t",
        "queue_id date_id interval_id switch_id loaded_at",
        True,
        "queue_id",
    ),
    "fact_plan": ("t", "skill_id date_id interval_id kind scenario", True, "skill_id"),
    "queue_skills": (
        "skill_id, queue_id",
        "skill_id skill_name queue_id",
        True,
        "skill_name",
    ),
    "incidents": ("incident_id", "incident_id", True, "service"),
    "sheet_rows": ("t", "file_path sheet_name row_no cells", False, None),
    "messages": ("message_id", "message_id folder sent_at", True, "subject"),
    "desk_rules": ("seq", "seq list_name", False, None),
    "issues": ("snapshot_id", "snapshot_id ticket_id fetched_at", False, "ticket_id"),
    "mail_issues": (
        "snapshot_id",
        "snapshot_id ticket_id fetched_at",
        False,
        "ticket_id",
    ),
    "ticket_archive": ("t", "ticket_id", True, "ticket_id"),
    "schedules": ("schedule_id", "schedule_id task_name", False, "task_name"),
    "run_log": ("t", "task_name logged_at worker status", True, "task_name"),
}


def write_dirty_dataset(folder, output_dir):
    connection = database(folder)
    for name in ("bridge_time_zone", "clock_ticks"):
        connection.view(name).write_parquet(f"{output_dir}/{name}.parquet")
    for name, (
        hash_key,
        non_nullable,
        allow_duplicates,
        skew_column,
    ) in _CORRUPTION_SPECS.items():
        select_exprs = []
        for column in connection.view(name).columns:
            expr = column
            if column == skew_column:
                most_frequent = f"(SELECT {column} FROM {name} GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"
                expr = f"if(hash({hash_key}) % 3 = 0, {most_frequent}, {expr})"
            if column not in non_nullable.split():
                expr = f"if(hash({hash_key}, '{column}') % 25 = 0, NULL, {expr})"
            select_exprs.append(f"{expr} AS {column}")
        query = f"SELECT {', '.join(select_exprs)} FROM {name} t"
        if allow_duplicates:
            query += f" UNION ALL {query} WHERE hash({hash_key}) % 11 = 0"
        connection.sql(query).write_parquet(f"{output_dir}/{name}.parquet")
