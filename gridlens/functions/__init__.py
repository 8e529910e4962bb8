"""Column functions: time parsing, calendar parts, labels and series times."""

from gridlens.functions.labels import array_to_columns, code_or_name, file_tag, mapped, normalize_label
from gridlens.functions.text import double_text
from gridlens.functions.timeparts import (
    calendar_parts,
    parse_utc_time,
    period_start,
    year_epoch_millis,
)

__all__ = [
    "array_to_columns",
    "calendar_parts",
    "code_or_name",
    "double_text",
    "file_tag",
    "mapped",
    "normalize_label",
    "parse_utc_time",
    "period_start",
    "year_epoch_millis",
]
