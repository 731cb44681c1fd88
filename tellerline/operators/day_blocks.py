"""Dyadic interval decomposition for matching days to date ranges without a range join.

The calendar is divided into blocks of 1, 2, 4, ... days, with one level per block size. A day belongs to one block per
level, and a period decomposes into at most two blocks per level. Periods can therefore be aggregated per block, and an
equi-join on the block ID matches a day to each period that contains it exactly once.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    call_function,
    coalesce,
    flatten,
    lit,
    sequence,
    shiftright,
    transform,
    unix_date,
    when,
    zeroifnull,
)

# Day indexes start this many days before the Unix epoch, and this many levels cover dates beyond the year 9999.
_DAY_OFFSET = 1 << 20
_NUM_LEVELS = 23


def blocks_containing_day(day: Column) -> Column:
    """Return the IDs of all blocks that contain `day`, one per level."""
    return array(
        *(
            shiftright(_day_index(day), level) * _NUM_LEVELS + level
            for level in range(_NUM_LEVELS)
        )
    )


def blocks_covering_period(start: Column, end: Column) -> Column:
    """Return the IDs of the blocks that exactly cover [`start`, `end`). A null bound is treated as unbounded."""
    start_index = zeroifnull(_day_index(start))
    end_index = coalesce(_day_index(end), lit(1 << (_NUM_LEVELS - 1)))

    def get_boundary_blocks(level: Column) -> Column:
        low = -call_function("shiftright", -start_index, level)
        high = call_function("shiftright", end_index, level)
        boundary_blocks = (when(low % 2 == 1, low), when(high % 2 == 1, high - 1))
        return array(
            *(
                when(low < high, block * _NUM_LEVELS + level)
                for block in boundary_blocks
            )
        )

    return array_compact(
        flatten(transform(sequence(lit(0), lit(_NUM_LEVELS - 1)), get_boundary_blocks))
    )


def _day_index(day: Column) -> Column:
    return unix_date(day) + _DAY_OFFSET
