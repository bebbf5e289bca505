"""Column expressions shared by the operators; all are Spark built-ins."""

from slant.functions.split import unit_hash
from slant.functions.text import combined_text, is_blank, one_line_preview, rounded_percent

__all__ = ["combined_text", "is_blank", "one_line_preview", "rounded_percent", "unit_hash"]
