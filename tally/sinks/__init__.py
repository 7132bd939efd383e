"""Text and table writers."""

from tally.sinks.text import (
    key_value_lines,
    refuse_own_input,
    tuple_lines,
    write_key_values,
    write_lines,
    write_table,
    write_tuples,
)

__all__ = [
    "key_value_lines",
    "refuse_own_input",
    "tuple_lines",
    "write_key_values",
    "write_lines",
    "write_table",
    "write_tuples",
]
