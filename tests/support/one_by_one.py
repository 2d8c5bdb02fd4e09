"""Sequential reference implementations of the order-dependent jobs, one sheet, cycle or snapshot at a time."""

from collections import Counter, defaultdict
from itertools import groupby

NOTIFICATION_COLUMNS = (
    "kind",
    "source_id",
    "ticket_id",
    "cycle_start",
    "recipient",
    "subject",
)


def load_sheets(sheets, table=()):
    """Return the table after loading the sheets in order. A sheet is a list of rows that begin with (keys, date)."""
    for rows in filter(None, sheets):
        dates = [row[1] for row in rows]
        key_sets = [set(column) for column in zip(*(row[0] for row in rows))]
        table = [
            row
            for row in table
            if not (
                min(dates) <= row[1] <= max(dates)
                and all(key in keys for key, keys in zip(row[0], key_sets))
            )
        ] + rows
    return table


def clean_subject(subject):
    for marker in ("FW: ", "FW:", "RE: ", "RE:"):
        subject = subject.replace(marker, "")
    return subject


def triage_in_cycles(mails):
    """Triage mail in five-minute cycles and return {message id: (outcome, id of the message that opened the ticket)}.

    Each mail is (message id, time, summary, outcome ignoring cycles).
    """

    def cycle_start(mail):
        return mail[1].replace(minute=mail[1].minute // 5 * 5, second=0, microsecond=0)

    opener_ids, result = defaultdict(list), {}
    for _, batch in groupby(sorted(mails, key=cycle_start), cycle_start):
        batch = list(batch)
        for message_id, _, summary, outcome in batch:
            earlier_ids = (
                opener_ids[clean_subject(summary)]
                if outcome in ("new_ticket", "low_score")
                else []
            )
            result[message_id] = (
                ("reply", min(earlier_ids)) if earlier_ids else (outcome, None)
            )
        for message_id, _, summary, _ in batch:
            if result[message_id][0] == "new_ticket":
                opener_ids[summary].append(message_id)
    return result


def find_changed_snapshots(stored_states, snapshots):
    """Return the ids of the snapshots that change an open ticket's state.

    `stored_states` maps each open ticket to its set of states. A snapshot is (id, ticket, fetched at, status, state).
    """
    stored_states = dict(stored_states)
    latest_fetch = {}
    changed_ids = []
    for snapshot_id, ticket, fetched_at, status, state in sorted(snapshots):
        latest_fetch[ticket] = max(fetched_at, latest_fetch.get(ticket, fetched_at))
        if fetched_at == latest_fetch[ticket] and stored_states.get(
            ticket, {state}
        ) != {state}:
            changed_ids.append(snapshot_id)
            stored_states[ticket] = {state}
            if status in (None, "Done", "Closed"):
                del stored_states[ticket]
    return changed_ids


def resolve_tracker_ids(origins, archived_tickets):
    """Map each message id to its first unarchived ticket, given every snapshot's (id, ticket, message id or None)."""
    messages_by_ticket = defaultdict(list)
    tracker_ids = {}
    for _, ticket, message_id in sorted(origins):
        messages_by_ticket[ticket] += [] if message_id is None else [message_id]
    for ticket, message_ids in messages_by_ticket.items():
        if message_ids and ticket not in archived_tickets:
            tracker_ids.setdefault(min(message_ids), ticket)
    return tracker_ids


def service_desk(archive, mails, snapshots, tracker_ids):
    """Simulate the service desk: in each cycle, triage the mail, then apply the snapshots in the order given.

    An archive row is (ticket, status, summary, tracked state, customer), a mail is (cycle, id, summary, accepted,
    sender), a snapshot is (cycle, id, ticket, status, summary, tracked state), and `tracker_ids` comes from
    `resolve_tracker_ids`. Returns all notifications as `NOTIFICATION_COLUMNS` tuples, and the final archive rows.
    """
    tickets, notifications = defaultdict(list), []
    for ticket, *row in archive:
        tickets[ticket].append(tuple(row))
    for cycle in sorted({row[0] for row in [*mails, *snapshots]}):
        active = [
            (ticket, row[1])
            for ticket, rows in tickets.items()
            for row in rows
            if row[0] not in (None, "Done")
        ]
        for _, source_id, summary, accepted, sender in (
            row for row in mails if row[0] == cycle
        ):
            reply_key = clean_subject(summary)
            if matches := [
                ticket for ticket, subject in active if subject == reply_key
            ]:
                notifications.append(
                    (
                        "customer_reply",
                        str(source_id),
                        min(matches),
                        cycle,
                        "desk-group",
                        None,
                    )
                )
            elif accepted:
                ticket = tracker_ids.get(source_id, f"BI-MAIL-{source_id}")
                tickets[ticket] = [("Open", summary, (None, None), sender)]
                notifications.append(
                    ("new_ticket", str(source_id), ticket, cycle, "desk-group", None)
                )
                notifications.append(
                    ("acknowledgement", str(source_id), ticket, cycle, sender, summary)
                )
        for _, source_id, ticket, status, summary, state in (
            row for row in snapshots if row[0] == cycle
        ):
            open_rows = [
                row for row in tickets[ticket] if row[0] not in (None, "Done", "Closed")
            ]
            if stale_rows := [row for row in open_rows if row[2] != state]:
                customer = min(
                    (row[3] for row in stale_rows if row[3] is not None), default=None
                )
                tickets[ticket] = [(status, summary, state, customer)]
                notifications.append(
                    ("update", str(source_id), ticket, cycle, customer, summary)
                )
    return notifications, [
        (ticket, *row) for ticket, rows in tickets.items() for row in rows
    ]


def simulate_scheduled_runs(slots, run_log, ticks):
    """Return the (rule, tick) of each run, given {(rule, task): slot times} and the (task, time) of external runs."""
    runs, run_log = [], list(run_log)
    for tick in ticks:
        due = [
            (rule, task)
            for (rule, task), times in slots.items()
            for slot in [max((time for time in times if time <= tick), default=None)]
            if slot
            and not any(name == task and slot <= time <= tick for name, time in run_log)
        ]
        runs += [(rule, tick) for rule, _ in due]
        run_log += [(task, tick) for _, task in due]
    return sorted(runs)


def compute_load_ledger(sheets):
    """Count the rows that each file added, deleted and still has in the table.

    A sheet is a list of rows that begin with (keys, date, file).
    """
    table, added, deleted = [], Counter(), Counter()
    for rows in filter(None, sheets):
        previous_table, table = table, load_sheets([rows], table)
        added[rows[0][2]] += len(rows)
        deleted[rows[0][2]] += len(previous_table) + len(rows) - len(table)
    return added, deleted, Counter(row[2] for row in table)
