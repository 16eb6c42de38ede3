"""Micro-batch sinks that append to versioned tables.

Each micro-batch adds only its own rows. It is committed together with the id of its streaming query and its batch
number. If the query stops after the commit but before Spark records the batch as done, the restarted query sends the
same batch again and the sink skips it. A query with a new checkpoint has a new id, so its batches are never mistaken
for those of an earlier query.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placepulse.sources.versioned import COMMIT_VERSION, VersionedTable

_QUERY_ID = "sql.streaming.queryId"
# Commits after which a stream rewrites its table, so that readers open few folders.
COMPACT_AFTER = 100


def newest_groups(table: VersionedTable, keys: list[str]) -> DataFrame | None:
    """The last committed row of every group (NULL keys included); None before the first commit."""
    changes = table.changes()
    if changes is None:
        return None
    columns = [c for c in changes.columns if c != COMMIT_VERSION]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*columns), COMMIT_VERSION).alias("_row"))
    return newest.select("_row.*")


def append_sink(
    table: VersionedTable,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    compact: Callable[[VersionedTable], DataFrame] | None = None,
    compact_after: int = COMPACT_AFTER,
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that appends ``prepare(batch)`` to ``table`` exactly once.

    Whenever the table has grown by ``compact_after`` commits, it is replaced by ``compact(table)``. The stream must
    then be the table's only writer.
    """

    def apply(batch: DataFrame, batch_id: int) -> None:
        writer = batch.sparkSession.sparkContext.getLocalProperty(_QUERY_ID)
        if writer is None:
            raise ValueError("this sink takes the micro-batches of a streaming query")
        if not table.has_batch(writer, batch_id):
            table.commit(prepare(batch), kind="append", writer=writer, batch_id=batch_id)
        if compact and len(table.folders()) > compact_after:
            table.commit(compact(table), kind="replace")

    return apply
