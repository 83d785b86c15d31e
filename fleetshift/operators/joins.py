"""Join helpers that broadcast only behind a size check.

``join_small`` counts at most ``max_rows + 1`` rows of the candidate side
(a limited scan, cheap next to the join) and broadcasts it only when it is
proven small; otherwise it leaves the choice to Catalyst and adaptive
execution, which pick a shuffled join and split skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold.  Route and zone tables are keyed by at most
# 1000 x 1000 integer pairs; a side bigger than this is shuffled instead.
BROADCAST_MAX_ROWS = 2_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` if it is proven small."""
    if how in ("inner", "left", "left_semi", "left_anti") and is_small(small, max_rows):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
