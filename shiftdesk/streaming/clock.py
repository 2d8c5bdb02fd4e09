"""Infer event-time progress from message arrival order, for streams without a reliable clock.

Timestamps are set by the sender and may be wrong, and the clock cannot be rolled back once it advances. A timestamp
therefore stays pending until later arrivals confirm it, and is ignored if they contradict it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction

RECENT_ARRIVALS = Table("recent_arrivals", "message_id bigint, sent_at timestamp_ntz")


@dataclass(frozen=True)
class ArrivalClock:
    """An event-time clock that only advances to timestamps confirmed by later arrivals.

    A later arrival confirms a timestamp if it is dated up to `horizon` after it, and contradicts it if dated before.
    A timestamp needs at least `witnesses` confirmations, and no fewer confirmations than contradictions. The clock
    therefore lags by `witnesses` messages and tolerates that many consecutive misdated ones. Arrival order is message
    ID order, and only the last `remembered` messages are kept as state.
    """

    witnesses: int = 2
    horizon: timedelta = timedelta(days=7)
    remembered: int = 64

    def advance(
        self, txn: Transaction, messages: DataFrame
    ) -> tuple[datetime, datetime] | tuple[None, None]:
        """Process a batch and return the stream's start time and current event time, or `(None, None)` if unknown."""
        valid_messages = messages.where(
            F.year("sent_at").between(datetime.min.year, datetime.max.year)
        )
        arrivals = (
            txn.read(RECENT_ARRIVALS)
            .union(valid_messages.select("message_id", "sent_at"))
            .distinct()
        )
        txn.replace(
            RECENT_ARRIVALS,
            arrivals.orderBy(F.desc("message_id")).limit(self.remembered),
        )
        confirmed_times = self._times_among_first(txn.read(RECENT_ARRIVALS))
        if not confirmed_times:
            return None, None
        if "first_arrival" not in txn.marks:
            txn.marks["first_arrival"] = min(
                self._times_among_first(arrivals) or confirmed_times
            ).isoformat()
        return datetime.fromisoformat(txn.marks["first_arrival"]), max(confirmed_times)

    def borne_out(self, timestamps: Sequence[datetime]) -> list[datetime]:
        """Return the timestamps confirmed by later arrivals. The input must be in arrival order."""

        def is_confirmed(
            timestamp: datetime, later_arrivals: Sequence[datetime]
        ) -> bool:
            confirmations = sum(
                timedelta() <= other - timestamp <= self.horizon
                for other in later_arrivals
            )
            return confirmations >= max(
                self.witnesses, sum(other < timestamp for other in later_arrivals)
            )

        return [
            timestamp
            for i, timestamp in enumerate(timestamps)
            if is_confirmed(timestamp, timestamps[i + 1 :])
        ]

    def _times_among_first(self, arrivals: DataFrame) -> list[datetime]:
        return self.borne_out(
            [
                sent_at
                for _, sent_at in arrivals.orderBy("message_id").take(self.remembered)
            ]
        )
