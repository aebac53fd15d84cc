"""Array functions that are not built into Spark."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    size,
)

_CHUNK_SIZE = 32


def scan_array(
    values: Column, initial: float, step: Callable[[Column, Column], Column]
) -> Column:
    """Scan an array of doubles with `state = step(state, value)` and return the state after each element.

    Appending to an array copies it, so states are accumulated in small chunks and flattened at the end.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def append_state(states: Column, value: Column) -> Column:
        return concat(states, F.array(step(last(states), value)))

    def append_chunk(chunks: Column, start: Column) -> Column:
        states = aggregate(
            F.slice(values, start, _CHUNK_SIZE),
            F.array(last(last(chunks))),
            append_state,
        )
        return concat(chunks, F.array(F.slice(states, 2, _CHUNK_SIZE)))

    chunk_starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_CHUNK_SIZE))
    seed = F.array(F.array(lit(initial))).cast("array<array<double>>")
    return F.slice(
        flatten(aggregate(chunk_starts, seed, append_chunk)), 2, size(values)
    )
