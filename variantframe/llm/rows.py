"""Dropping single rows from tables without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from variantframe.checkpoints import materialize, output_folder

#: Row numbers that fit easily in a task's memory.
SENT_ROWS = 1 << 20


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy of ``df`` with a number of its own for every row, and the name of the number's column.

    The copy is what makes the numbers last: computed anew, rows could come in
    another order.  The name is one that ``df`` doesn't have.
    """
    name = "row_number"
    while name in map(str.lower, df.columns):
        name = f"_{name}"
    folder = output_folder(df.sparkSession, "rows")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder, compression="zstd")
    return df.sparkSession.read.parquet(folder), name


def without_rows(rows: DataFrame, number: str, dropped: DataFrame) -> DataFrame:
    """``rows``, as ``numbered`` gives them, without those whose number is in ``dropped``; the number goes too.

    Up to ``SENT_ROWS`` numbers are sent to every executor, so that the rows themselves stay where they are.
    """
    gone = materialize(dropped.select(number))
    if gone.count() <= SENT_ROWS:
        gone = F.broadcast(gone)
    return rows.join(gone, number, "left_anti").drop(number)
