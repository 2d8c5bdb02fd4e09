"""The expected structure of the workbooks that sites submit."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

DATE_COLUMN = "date"
SITE_COLUMN = "site"


@dataclass(frozen=True)
class Layout:
    """The schema of one sheet type and its target table.

    `labels` are the date and scope key columns. A row missing one of the `expected_keys` gets the validation
    status `no_<key>`.
    """

    name: str
    labels: tuple[str, ...]
    measures: tuple[str, ...]
    expected_keys: tuple[str, ...] = ()

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that, together with the date, determine which stored rows a sheet replaces."""
        return tuple(label for label in self.labels if label != DATE_COLUMN)

    @property
    def columns(self) -> tuple[str, ...]:
        """All required columns for a sheet of this layout."""
        return self.labels + self.measures


STAFF_TIME = Layout(
    "staff_time",
    labels=("site", "date", "project", "staff_category"),
    measures=tuple(
        """timesheet_plus_overtime timesheet overtime logged_in ring talk hold wrap_up waiting break_time training
        coaching mentoring manager_call other_paid_breaks wrap_up_unpaid outbound offline_system offline_billed
        lunch client_paid_training ring_paid""".split()
    ),
    expected_keys=("project",),
)
SERVICE_KPIS = Layout(
    "service_kpis",
    labels=("region", "site", "service", "service_group", "date"),
    measures=tuple(
        """load_forecast work_time_planned work_time_base queued handled handled_in_target avg_wait max_wait
        aht_inbound avg_talk_inbound avg_after_call_inbound work_time_inbound work_time_unpaid fcr outbound_count
        aht_outbound work_time_outbound paid_enquiries electronic_requests telegrams_and_notices md
        missed_calls""".split()
    ),
)


@dataclass(frozen=True)
class Template:
    """Workbook parsing configuration. Sheets are loaded, header rows tried and layouts matched in the order listed.

    A column's header defaults to its name; `captions` can override it with arbitrary text.
    """

    sheets: tuple[str, ...] = ("source", "staff")
    header_rows: tuple[int, ...] = (1, 3)
    layouts: tuple[Layout, ...] = (STAFF_TIME, SERVICE_KPIS)
    total_label: str = "TOTAL:"
    captions: Mapping[str, str] = field(default_factory=dict)

    def header(self, column: str) -> str:
        """Return the exact header text expected for a column."""
        return self.captions.get(column, column)


TEMPLATE = Template()
