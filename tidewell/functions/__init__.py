"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation with no Python per row.
"""

from tidewell.functions.parsing import (
    parsed_fields, strip_one_cr, split_fields, strict_integer, parsed_line, reject_reason,
)
from tidewell.functions.render import record_text, log_line, LOG_PREFIX
from tidewell.functions.arithmetic import wrap_int32
from tidewell.functions.timefmt import format_epoch_ms, window_start, TIME_PATTERN
from tidewell.functions.text import decode_utf8

__all__ = [
    "parsed_fields", "strip_one_cr", "split_fields", "strict_integer", "parsed_line", "reject_reason",
    "record_text", "log_line", "LOG_PREFIX", "wrap_int32", "format_epoch_ms",
    "window_start", "TIME_PATTERN", "decode_utf8",
]
