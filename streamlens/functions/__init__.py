"""Column expressions shared by the operators (JVM-side, no Python UDFs)."""

from streamlens.functions.json import json_kind
from streamlens.functions.text import (
    CONTROL_AND_SPACE,
    int32_text,
    int64_text,
    is_int_text,
    split_dropping_trailing_empty,
    strip_control,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "int32_text",
    "int64_text",
    "is_int_text",
    "json_kind",
    "split_dropping_trailing_empty",
    "strip_control",
]
