"""Column expressions shared by the operators; all run inside the JVM."""

from clickweave.functions.numeric import mean_half_up, pct_half_up, ratio_half_up, trunc_div
from clickweave.functions.payload import extract_properties, payload_struct
from clickweave.functions.text import blank_to_null, is_blank, token_match
from clickweave.functions.timeparse import epoch_seconds, parse_event_time

__all__ = [
    "blank_to_null",
    "epoch_seconds",
    "extract_properties",
    "is_blank",
    "mean_half_up",
    "parse_event_time",
    "payload_struct",
    "pct_half_up",
    "ratio_half_up",
    "token_match",
    "trunc_div",
]
