"""Streaming sink that commits each micro-batch to the warehouse exactly once."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradehouse.sources.warehouse import Table, Warehouse


@dataclass(frozen=True)
class PendingCommit:
    """A micro-batch's uncommitted table writes and progress markers."""

    replace: Mapping[str, Table] = field(default_factory=dict)
    append: Mapping[str, Table] = field(default_factory=dict)
    marks: Mapping[str, object] = field(default_factory=dict)


def start_sink(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], PendingCommit],
    *,
    mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that commits the output of ``write_batch`` atomically with the batch ID.

    Spark may replay the last batch after a restart; the stored ID prevents a duplicate commit.
    The checkpoint is stored under the warehouse root so that it stays in sync with the tables.

    If ``every`` is a trigger interval, such as ``"5 minutes"``, the stream keeps running.
    Otherwise it stops after processing all available data.
    """
    batch_id_key = f"stream {name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.marks.get(batch_id_key, -1):
            # Stateful operators only save their state if the batch is fully evaluated.
            batch_df.write.format("noop").mode("append").save()
            return
        changes = write_batch(batch_df)
        marks = {**changes.marks, batch_id_key: batch_id}
        warehouse.commit(replace=changes.replace, append=changes.append, marks=marks)

    writer = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .foreachBatch(process_batch)
    )
    writer_with_trigger = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer_with_trigger.start()
