"""Keep every user's last known location current as position fixes stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spotrank.operators import geo
from spotrank.streaming.batches import compact, read_batches, trigger_options, write_batch

USER_LOCATION = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("fix_id", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
])


def current_user_locations(spark: SparkSession, state_dir: str) -> DataFrame:
    """Each user's newest location over all batches stored in ``state_dir``."""
    return geo.latest_location(read_batches(spark, state_dir, USER_LOCATION).drop("batch_id"))


def latest_user_locations(
    fixes: DataFrame,
    catalog: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    *,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Store each micro-batch's user locations.

    A batch resolves its fixes to places and stores each user's newest.  Readers take the
    newest over all batches by (ts, fix_id), so late fixes win only when they really are the
    newest, a repeated fix changes nothing, and a replayed batch replaces itself.
    """

    def newest(rows: DataFrame) -> DataFrame:
        return geo.latest_location(rows).withColumn("batch_id", F.lit(0).cast("long"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        compact(batch.sparkSession, state_dir, USER_LOCATION, batch_id, newest)
        incoming = geo.latest_location(geo.resolve_fixes(batch, catalog))
        write_batch(incoming.select(*USER_LOCATION.names), state_dir, batch_id)

    return (
        fixes.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_options(available_now, processing_time))
        .start()
    )
