"""Recurrences over a per-key daily time series.

A series is an array with at most one entry per date, so its length is bounded by the number of calendar
days regardless of how many feed rows the key has. Entries are structs whose first field, ``day``, is the date.
"""

from collections.abc import Callable, Iterable, Mapping
from datetime import date

from daybreak.functions.dates import date_array_literal

BLOCK_LENGTH = 24


def entry_type(fields: Mapping[str, str]) -> str:
    """Build the struct type of a series entry: ``day`` followed by ``fields``."""
    return (
        "STRUCT<day: DATE, "
        + ", ".join(f"{name}: {data_type}" for name, data_type in fields.items())
        + ">"
    )


def pad_series(series: str, fields: Mapping[str, str], days: Iterable[date]) -> str:
    """Pad ``series`` with a null-valued entry for each missing date in ``days``, and sort it by date."""
    existing_entries = (
        f"coalesce({series}, CAST(array() AS ARRAY<{entry_type(fields)}>))"
    )
    null_fields = ", ".join(
        f"'{name}', CAST(NULL AS {data_type})" for name, data_type in fields.items()
    )
    missing_entries = f"transform(array_except({date_array_literal(days)}, {existing_entries}.day), gap -> named_struct('day', gap, {null_fields}))"
    return f"sort_array(concat({existing_entries}, {missing_entries}))"


def scan_series(
    series: str, state_type: str, update_state: Callable[[str, str], str]
) -> str:
    """Compute a prefix scan over the column ``series``, returning an array of the state after each entry.

    ``update_state(entry, state)`` returns the next state; the initial state is null.

    Spark copies a fold's accumulator at every step, so accumulating all states in one fold would take
    quadratic time. Instead, a first fold computes only the initial state of each block of entries, and the
    blocks are then scanned independently.
    """

    def slice_block(block_index: str) -> str:
        return f"slice({series}, {block_index} * {BLOCK_LENGTH} + 1, {BLOCK_LENGTH})"

    block_placeholders = (
        f"array_repeat(0, CAST((size({series}) - 1) DIV {BLOCK_LENGTH} AS INT))"
    )
    next_block = slice_block("(size(starts) - 1)")
    initial_states = f"array(CAST(NULL AS {state_type}))"
    block_end_state = f"aggregate({next_block}, element_at(starts, -1), (state, entry) -> {update_state('entry', 'state')})"
    block_start_states = f"aggregate({block_placeholders}, {initial_states}, (starts, _) -> concat(starts, array({block_end_state})))"
    appended_states = (
        f"concat(states, array({update_state('entry', 'element_at(states, -1)')}))"
    )
    block_states = f"aggregate({slice_block('number')}, array(start), (states, entry) -> {appended_states})"
    return f"flatten(transform({block_start_states}, (start, number) -> slice({block_states}, 2, {BLOCK_LENGTH})))"
