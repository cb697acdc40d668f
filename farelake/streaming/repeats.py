"""Map-side deduplication for streams."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch of `df`, which must not have nested columns.

    Streaming `distinct` does no partial aggregation before its shuffle. Without this step, a device that
    repeatedly sends the same record would cause skew, with all the duplicates going to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.Table.from_batches([batch]).group_by(
                batch.schema.names, use_threads=False
            )
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema.toNullable())
