"""Column expressions: hashing, names and calendar attributes."""

from starvault.functions.calendar import date_key, day_name, day_of_week_from_sunday, month_name
from starvault.functions.hashing import composite_hash, field_text, hub_hash
from starvault.functions.text import full_name

__all__ = [
    "composite_hash",
    "date_key",
    "day_name",
    "day_of_week_from_sunday",
    "field_text",
    "full_name",
    "hub_hash",
    "month_name",
]
