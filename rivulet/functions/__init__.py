"""Column expressions shared by the operators: splitting, stripping, decoding and epoch windows."""

from rivulet.functions.text import (
    decode_utf8,
    shortest_decimal,
    split_keep_inner,
    status_value,
    strip_controls,
)
from rivulet.functions.timecols import (
    batch_key,
    epoch_window_end,
    key_millis,
    millis_day,
    micros_day,
)

__all__ = [
    "batch_key",
    "decode_utf8",
    "epoch_window_end",
    "key_millis",
    "micros_day",
    "millis_day",
    "shortest_decimal",
    "split_keep_inner",
    "status_value",
    "strip_controls",
]
