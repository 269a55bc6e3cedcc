"""``DataFrame -> DataFrame`` operators of the restatable daily summary."""

from dayledger.operators.filters import in_window, known_as_of, known_by_end_of, outside_window
from dayledger.operators.latest import latest_per_key, top_per_key
from dayledger.operators.summary import daily_summary, summary_as_of, with_run_stamp
from dayledger.operators.typing import stored_prefilter, typed_log

__all__ = [
    "daily_summary",
    "in_window",
    "known_as_of",
    "known_by_end_of",
    "latest_per_key",
    "outside_window",
    "stored_prefilter",
    "summary_as_of",
    "top_per_key",
    "typed_log",
    "with_run_stamp",
]
