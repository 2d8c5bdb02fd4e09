"""Factories for synthetic source rows with sensible defaults, so that a test sets only the relevant fields."""

import io
import json
from xml.sax.saxutils import escape
from zipfile import ZipFile

from shiftdesk.plans.workbooks.template import STAFF_TIME
from shiftdesk.sources.xlsx import sheets_of
from tests.support.frames import at, day

CHAT_USER = 7
RULES = [
    (1, "allow", "@corp.example", None),
    (2, "ignore", "robot@corp.example", None),
    (3, "lexicon", "report", 1),
    (4, "lexicon", "report", 6),
    (5, "route", "weekly outage", None),
    (6, "route", "outage", None),
    (7, "chat_user", str(CHAT_USER), None),
    (8, "allow", None, None),
]
# date_id n maps to 2025-01-n in zone MSK, where no offset applies. Interval 1001 holds whole-day corrections.
BRIDGE = [
    (date_id, interval, "MSK", day(f"2025-01-{date_id}"), interval, name)
    for date_id in range(27, 32)
    for interval, name in {
        0: "00:00-00:30",
        1: "00:30-01:00",
        47: "23:30-00:00",
        1001: "Unassigned",
    }.items()
]


def make_queue_fact(date_id=30, interval_id=0, queue_id=1, **values):
    keys = {
        "queue_id": queue_id,
        "date_id": date_id,
        "interval_id": interval_id,
        "switch_id": 1,
    }
    return keys | {"loaded_at": at(f"2025-01-{date_id} 01:00")} | values


def make_plan_fact(kind, scenario, skill_id=1, date_id=30, interval_id=0, **values):
    keys = {"skill_id": skill_id, "date_id": date_id, "interval_id": interval_id}
    return keys | {"kind": kind, "scenario": scenario} | values


def link(skill_id=1, queue_id=1, skill_name="Sales", region_id=1, **values):
    ids = {"region_id": region_id, "group_id": 1, "target_skill_id": 100 + skill_id}
    return (
        {"skill_id": skill_id, "queue_id": queue_id, "skill_name": skill_name}
        | ids
        | values
    )


def make_incident(incident_id, start, end=None, **values):
    return {
        "incident_id": incident_id,
        "started_at": start and at(start),
        "ended_at": end and at(end),
    } | values


def mail(
    message_id,
    subject="Figures",
    body="report report",
    sent_at="2025-01-10 09:00",
    **values,
):
    envelope = {
        "folder": "Inbox",
        "sender_address": "ann@corp.example",
        "recipients": "reports@desk.example",
    }
    return (
        envelope
        | {
            "message_id": message_id,
            "sent_at": at(sent_at),
            "subject": subject,
            "body": body,
        }
        | values
    )


def poll(message_id, texts, sent_at="2025-01-10 09:00", user=CHAT_USER):
    """Build a chat poll response with one update per entry of `texts`, which maps update ids to message texts."""
    updates = [
        {
            "update_id": update_id,
            "message": {"from": {"id": user}, "chat": {"id": 70}, "text": text},
        }
        for update_id, text in texts.items()
    ]
    return make_raw_poll(
        message_id, json.dumps({"ok": True, "result": updates}), sent_at
    )


def make_raw_poll(message_id, body, sent_at="2025-01-10 09:00"):
    return {
        "message_id": message_id,
        "folder": "Chat",
        "sent_at": at(sent_at),
        "body": body,
    }


def make_archived_ticket(ticket_id, status="Open", **values):
    return {
        "ticket_id": ticket_id,
        "status": status,
        "customer": "ann@corp.example",
        "comments": "",
    } | values


def make_snapshot(
    snapshot_id,
    ticket_id,
    fetched_at="2025-01-10 09:00",
    status="Open",
    says=(),
    files=None,
    **issue,
):
    return {
        "snapshot_id": snapshot_id,
        "ticket_id": ticket_id,
        "fetched_at": at(fetched_at),
        "issue": {"status": {"name": status}} | issue,
        "comments": [{"author": "Bo", "body": body} for body in says],
        "attachments": files
        and [{"filename": name, "content": content} for name, content in files],
    }


def rule(
    schedule_id, task_name="Load", start_s=0, end_s=86_399, freq_s=3_600, **values
):
    base = {
        "schedule_id": schedule_id,
        "task_name": task_name,
        "customer": "desk",
        "recurrence": "Every day",
    }
    return base | {"start_s": start_s, "end_s": end_s, "freq_s": freq_s} | values


def run(logged_at, status="Done", task_name="Load", **values):
    return {
        "task_name": task_name,
        "logged_at": at(logged_at),
        "worker": "Worker_0",
        "status": status,
    } | values


def make_staff_cells(*rows):
    """Build the cells of a staff time sheet. Each row is a site, date, project, staff category and any measures."""
    return [list(STAFF_TIME.columns), *map(list, rows)]


def sheet(file_path, cells, sheet_name="staff"):
    return [
        (file_path, sheet_name, row_no, row)
        for row_no, row in enumerate(cells, start=1)
    ]


def make_sheet_xml(cells):
    xml_rows = (
        "".join(f'<c t="inlineStr"><is><t>{escape(text)}</t></is></c>' for text in row)
        for row in cells
    )
    return "".join(f"<row>{row}</row>" for row in xml_rows)


def make_workbook(sheets, shared_strings=""):
    """Build an XLSX file from a mapping of sheet names to the XML inside their `sheetData` elements."""
    xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels = '<Relationship Id="s" Type="types/sharedStrings" Target="/xl/texts.xml"/>'
    buffer, entries = io.BytesIO(), ""
    with ZipFile(buffer, "w") as archive:
        for index, (name, rows) in enumerate(sheets.items()):
            archive.writestr(
                f"xl/grids/{index}.xml",
                f"<worksheet {xmlns}><sheetData>{rows}</sheetData></worksheet>",
            )
            rels += f'<Relationship Id="g{index}" Type="types/worksheet" Target="grids/{index}.xml"/>'
            entries += f'<sheet name="{name}" r:id="g{index}"/>'
        archive.writestr("xl/texts.xml", f"<sst {xmlns}>{shared_strings}</sst>")
        archive.writestr(
            "xl/_rels/workbook.xml.rels", f"<Relationships>{rels}</Relationships>"
        )
        archive.writestr(
            "xl/workbook.xml",
            f'<workbook {xmlns} xmlns:r="links"><sheets>{entries}</sheets></workbook>',
        )
    return buffer.getvalue()


def make_staff_workbook(*rows):
    """Build an XLSX file with the given rows in its staff sheet and only a header in its source sheet."""
    return make_workbook(
        {
            "source": make_sheet_xml(make_staff_cells()),
            "staff": make_sheet_xml(make_staff_cells(*rows)),
        }
    )


def read_sheets(content, sheet_names):
    return {
        name: list(rows) for name, rows in sheets_of(io.BytesIO(content), sheet_names)
    }
