"""The pipeline shared by all streaming jobs: a stream, a batch handler and a checkpoint."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.sources.tables import Table


@dataclass(frozen=True)
class StreamingPipeline:
    """A streaming pipeline that writes to the tables under ``folder``.

    The checkpoint is stored in the same folder because its batch IDs must match those of the
    tables. ``growing`` lists the tables that batches append to; each of their partitions is
    compacted once it spans more than ``max_folders`` folders.
    """

    stream: DataFrame
    folder: str
    apply_batch: Callable[[DataFrame, int], None]
    read: Callable[[], DataFrame]
    growing: Sequence[Table] = ()
    max_folders: int = 64

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the stream with a trigger such as ``processingTime="1 minute"``."""
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self._take)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all data that has arrived since the last run, then stop and return the output."""
        self.start(availableNow=True).awaitTermination()
        return self.read()

    def _take(self, batch_df: DataFrame, batch_id: int) -> None:
        self.apply_batch(batch_df, batch_id)
        for table in self.growing:
            table.compact(self.max_folders)
