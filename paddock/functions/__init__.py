"""Column expressions shared by the analyses."""

from paddock.functions.columns import (caption, clock_label, display_name, position_label,
                                       session_time_ms)

__all__ = ["caption", "clock_label", "display_name", "position_label", "session_time_ms"]
