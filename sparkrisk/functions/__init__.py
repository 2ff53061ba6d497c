"""Column expressions shared by the jobs: id and time parsing, numeric cleanup."""

from sparkrisk.functions.ids import id_number, prefixed_id_number
from sparkrisk.functions.numeric import missing_double, nan_to_null, not_missing
from sparkrisk.functions.timestamps import event_time

__all__ = [
    "event_time",
    "id_number",
    "missing_double",
    "nan_to_null",
    "not_missing",
    "prefixed_id_number",
]
