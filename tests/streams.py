"""Helpers for running a streaming job on test-supplied input batches."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sonolake.streaming.feed import read_feed


def delete_last_commit(checkpoint: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after the write, so that Spark replays the batch."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint / "commits" / name).unlink(missing_ok=True)


class StreamHarness:
    """Run ``job(messages, location, checkpoint)`` with its own input, checkpoint and output directories."""

    def __init__(self, spark, root: Path, job):
        self.location = str(root / "live")
        self._spark = spark
        self._job = job
        self._inbox = root / "inbox"
        self._checkpoint = root / "checkpoint"
        self._inbox.mkdir()

    def deliver(self, messages: pa.Table):
        pq.write_table(
            messages, self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet"
        )
        return self._catch_up()

    def repeat_last_batch(self) -> None:
        delete_last_commit(self._checkpoint)
        assert self._catch_up().lastProgress["numInputRows"] > 0

    def _catch_up(self):
        messages = read_feed(self._spark, str(self._inbox))
        query = self._job(messages, self.location, str(self._checkpoint))
        query.awaitTermination()
        return query
