"""Run parameters of the survey pipeline, gathered in one immutable object.

Every business constant the jobs depend on lives here, so a run is fully
described by its inputs plus one ``NpsConfig``.
"""

from __future__ import annotations

import dataclasses
from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

# The instant the jobs treat as "now" unless told otherwise.  Pinning the
# clock makes reruns over the same tables reproducible; pass a config with
# ``now=None`` to read the wall clock once at the start of a run.
PINNED_NOW = datetime(2026, 10, 15, 15, 0, 0, tzinfo=timezone.utc)

# Store references that name a channel rather than a physical store.
PLACEHOLDER_STORE_REFS = ("delivery", "market_research", "last_purchase_store", "physical")

# Substrings of the survey journey that mark an in-store answer.
STORE_JOURNEY_PATTERNS = ("physical", "transactional")

# Late-answer cutoff rules: first day of the order month plus ``cutoff_days``,
# or the literal seventh day after the order month ends.
CUTOFF_RULES = ("days_after_month_start", "day_7")

# The three classes the survey platform sends, in their canonical spelling.
CLASSES = ("promoter", "neutral", "detractor")


@dataclasses.dataclass(frozen=True)
class NpsConfig:
    now: datetime | None = PINNED_NOW
    timezone: str = "America/Sao_Paulo"
    # Before the cutover the answer date is the reporting date; from it on,
    # the order date is, and late answers are cut off.
    cutover: date = date(2026, 6, 19)
    # "days_after_month_start": answer date <= first day of the order month
    # plus ``cutoff_days``.  "day_7": answer date <= last day of the order
    # month plus 7 days (what the business rule literally says).
    cutoff_rule: str = "days_after_month_start"
    cutoff_days: int = 37
    journey_patterns: tuple[str, ...] = STORE_JOURNEY_PATTERNS
    excluded_store_refs: tuple[str, ...] = PLACEHOLDER_STORE_REFS
    channel: str = "Physical Store"
    tax_id_width: int = 11
    trailing_months: int = 12
    calendar_start: date = date(2025, 1, 1)
    calendar_end: date = date(2026, 12, 31)
    # Label for customers without orders in the frequency bands; ``None``
    # keeps them in the open-ended top band, as the dashboard always did.
    zero_orders_label: str | None = None
    # Largest row count a lookup table may have and still be broadcast.
    broadcast_max_rows: int = 200_000

    def __post_init__(self) -> None:
        if self.cutoff_rule not in CUTOFF_RULES:
            raise ValueError(f"cutoff_rule must be one of {CUTOFF_RULES}, not {self.cutoff_rule!r}")
        if self.calendar_start > self.calendar_end:
            raise ValueError("calendar_start is after calendar_end")
        if self.cutoff_days < 0 or self.trailing_months < 0 or self.tax_id_width <= 0 or self.broadcast_max_rows < 0:
            raise ValueError("cutoff_days, trailing_months and broadcast_max_rows must be >= 0, tax_id_width > 0")
        if not self.journey_patterns:
            raise ValueError("journey_patterns must not be empty")

    def resolved(self) -> "NpsConfig":
        """The same config with the clock read, if it was left open."""
        if self.now is not None:
            return self
        return dataclasses.replace(self, now=datetime.now(timezone.utc))

    @property
    def now_utc(self) -> datetime:
        now = self.resolved().now
        if now.tzinfo is None:
            now = now.replace(tzinfo=timezone.utc)
        return now.astimezone(timezone.utc)

    @property
    def local_now(self) -> datetime:
        """Wall-clock time at the business location, without zone."""
        return self.now_utc.astimezone(ZoneInfo(self.timezone)).replace(tzinfo=None)

    @property
    def as_of(self) -> date:
        """The business day of the run."""
        return self.local_now.date()

    @property
    def refreshed_at(self) -> datetime:
        """Local wall-clock time in whole seconds, labelled as UTC."""
        return self.local_now.replace(microsecond=0, tzinfo=timezone.utc)

    @property
    def trailing_start(self) -> date:
        """``as_of`` minus ``trailing_months``, clamped to the month end."""
        y, m = divmod(self.as_of.year * 12 + self.as_of.month - 1 - self.trailing_months, 12)
        m += 1
        first_next = date(y + (m == 12), m % 12 + 1, 1)
        last_day = (first_next - timedelta(days=1)).day
        return date(y, m, min(self.as_of.day, last_day))


DEFAULT = NpsConfig()
