"""Range partitioning for merge target tables."""

from collections.abc import Collection
from typing import NamedTuple

# Ranges widen as keys grow, so each doubling of ids adds at most 4,096 partitions regardless of their distribution.
_SIGNIFICANT_BITS = 13
# Maximum number of range predicates pushed down to a Parquet scan for row group skipping.
_MAX_PUSHED_RANGES = 64


class RangePartitioner(NamedTuple):
    """Partition by ranges of `position`, an integer SQL expression over the table's key.

    Each range is at least `2**least_bits` wide and identified by its lower bound. Nulls are treated as 0.
    """

    position: str
    least_bits: int = 20

    @property
    def start(self) -> str:
        """SQL expression for the lower bound of a row's partition."""
        key_sql = f"coalesce(bigint({self.position}), 0)"
        bits_sql = (
            f"greatest(length(bin({key_sql})) - {_SIGNIFICANT_BITS}, {self.least_bits})"
        )
        return f"shiftleft(shiftright({key_sql}, {bits_sql}), {bits_sql})"

    def among(self, partition_starts: Collection[int]) -> str:
        """Build a SQL predicate matching rows in any of the given partitions."""
        ranges = []
        for start in sorted(partition_starts):
            bits = max(
                (start % 2**64).bit_length() - _SIGNIFICANT_BITS, self.least_bits
            )
            merged_start = (
                ranges.pop()[0] if ranges and ranges[-1][1] == start - 1 else start
            )
            ranges.append((merged_start, start + 2**bits - 1))
        if len(ranges) > _MAX_PUSHED_RANGES:
            return f"{self.start} IN ({', '.join(map(str, partition_starts))})"
        range_predicate = " OR ".join(
            f"{self.position} >= {low} AND {self.position} <= {high}"
            for low, high in ranges
        )
        null_clause = (
            f"OR {self.position} IS NULL"
            if 0 in partition_starts
            else f"AND {self.position} IS NOT NULL"
        )
        return f"({range_predicate}) {null_clause}" if ranges else "false"


BY_ACTIVITY = RangePartitioner("activity_id")
BY_DELIVERY = RangePartitioner("delivery_id")
# Gear ids consist of a letter followed by a serial number.
BY_GEAR = RangePartitioner("bigint(regexp_substr(gear_id, '[0-9]{1,18}'))")
BY_DAY = RangePartitioner("unix_date(date_day)", least_bits=5)


def partition_by_timestamp(column: str) -> RangePartitioner:
    """Return a partitioner that splits a timestamp column into ranges of about three days."""
    return RangePartitioner(f"unix_seconds({column})", least_bits=18)
