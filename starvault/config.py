"""Run parameters shared by every job of one load."""

from __future__ import annotations

import datetime as _dt

# Record source written into the vault's `source` column unless a run names another.
DEFAULT_SOURCE = "chinook"
# Origin tag written into bronze snapshots' `_source` column.
DEFAULT_BRONZE_SOURCE = "chinook-db"
# A fixed load instant, so that repeated runs of the same inputs are comparable.
DEFAULT_LOAD_TS = _dt.datetime(2025, 6, 8, 0, 0, 0, tzinfo=_dt.timezone.utc)
# Calendar bounds of the date dimension, both ends included.
DEFAULT_CALENDAR_START = _dt.date(2009, 1, 1)
DEFAULT_CALENDAR_END = _dt.date(2050, 12, 31)


def as_utc(ts: _dt.datetime) -> _dt.datetime:
    """Return ``ts`` as an aware UTC instant; naive values are read as UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=_dt.timezone.utc)
    return ts.astimezone(_dt.timezone.utc)
