"""Join helpers that keep broadcasts behind an explicit size check."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of a lookup that may be broadcast.  Gene-level
# dimensions (about 45k human genes) and per-file catalogues stay far below
# it; anything larger falls back to a shuffle join, where adaptive execution
# still splits skewed partitions.
MAX_BROADCAST_ROWS = 1_000_000
# Upper bound on its size, counted as JSON text.
MAX_BROADCAST_BYTES = 128 << 20


def broadcast_if_small(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Return ``small`` with a broadcast hint only if it is within ``max_rows`` rows and ``MAX_BROADCAST_BYTES``.

    The table is persisted first so that the size check and the join share
    one evaluation; identical plans share the cached data across queries.
    A lost executor only means the small table is recomputed.
    """
    small = small.persist(StorageLevel.MEMORY_AND_DISK)
    size = F.sum(F.octet_length(F.to_json(F.struct("*"))))
    # Counted where the rows are: a limit would first send them all to one task.
    rows, text = small.agg(F.count("*"), F.coalesce(size, F.lit(0))).first()
    return F.broadcast(small) if rows <= max_rows and text <= MAX_BROADCAST_BYTES else small
