"""Deduplicate lines that a stream delivers more than once."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate_stream(lines: DataFrame, max_delay: str | None = None) -> DataFrame:
    """Keep the first row for each ``line_id`` in a stream. Only the keys are stored in state.

    By default, late data is always processed and state never expires. A ``max_delay`` such as
    ``"3 days"`` sets a watermark on ``logged_at``. Lines older than the watermark are dropped,
    which bounds the state of this operator and of any downstream time windows.
    """

    # Spark does no map-side combine before this shuffle, so each task first deduplicates its own
    # Arrow batches. Otherwise, a heavily duplicated line would skew the partition for its ID.
    @F.arrow_udf("boolean")
    def is_first_in_batch(ids: pa.Array) -> pa.Array:
        return pa.array(~ids.to_pandas().duplicated())

    locally_deduped_df = lines.where(is_first_in_batch.asNondeterministic()("line_id"))
    if max_delay is None:
        return locally_deduped_df.dropDuplicates(["line_id"])
    return locally_deduped_df.withWatermark("logged_at", max_delay).dropDuplicates(
        ["line_id", "logged_at"]
    )
