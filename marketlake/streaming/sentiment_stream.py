"""Live per-symbol headline sentiment mix with Structured Streaming.

Headlines arrive in ingestion order; some arrive up to 40 days after they were
published and about 1% are re-delivered copies.  The stream

1. sets an event-time watermark on ``published_at`` that trails the newest
   published time by ``late_delay`` (45 days by default, above the 40-day
   lateness the feed allows), so late headlines are still counted;
2. drops re-delivered copies with ``dropDuplicates(headline_id, published_at)``:
   a copy either meets the original in the de-duplication state or, once that
   state has expired, is older than the watermark and is dropped as too late,
   so it is never counted twice.  The state holds only the ids of the last
   ``late_delay`` of event time;
3. keeps per-symbol counts in a streaming aggregation (state: one row per
   symbol) and writes the complete table each micro-batch as a new committed
   version of a TableStore table, so readers always see a whole snapshot.

Progress (source offsets, de-duplication and aggregation state) lives in the
checkpoint folder: a restart after a stop continues where it left off, and a
re-run micro-batch writes the same counts as a newer snapshot, so nothing is
lost or counted twice.  Snapshots are named by time, so those of a query that
starts with a new checkpoint follow the older ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.text import symbol_key
from marketlake.operators.sentiment import NEGATIVE, POSITIVE, mix_columns
from marketlake.sources.tables import PUBLISHED, TableStore, new_version

MIX_TABLE = "headline_sentiment_counts"

HEADLINE_SCHEMA = T.StructType(
    [
        T.StructField("headline_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ]
)


def sentiment_counts_stream(headlines: DataFrame, late_delay: str = "45 days") -> DataFrame:
    """Streaming per-symbol (symbol, headlines, positive, negative) counts of distinct headlines."""
    event_time = F.col("published_at").cast("timestamp")
    distinct = (
        headlines.withColumn("_event", event_time)
        .withWatermark("_event", late_delay)
        .dropDuplicates(["headline_id", "_event"])
    )
    labelled = distinct.select(
        symbol_key(F.col("symbol")).alias("symbol"),
        F.when(F.col("label") == POSITIVE, 1).otherwise(0).alias("_pos"),
        F.when(F.col("label") == NEGATIVE, 1).otherwise(0).alias("_neg"),
    ).where(F.col("symbol").isNotNull())
    return labelled.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("headlines"),
        F.sum("_pos").alias("positive"),
        F.sum("_neg").alias("negative"),
    )


def current_mix(store: TableStore) -> DataFrame:
    """The latest committed snapshot as (symbol, headlines, positive_pct, negative_pct, neutral_pct)."""
    counts = store.read(MIX_TABLE)
    return counts.select("symbol", *mix_columns(F.col("headlines"), F.col("positive"), F.col("negative")))


def run_sentiment_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    store: TableStore,
    schema: T.StructType = HEADLINE_SCHEMA,
    files_per_batch: int = 1,
    late_delay: str = "45 days",
    until_caught_up: bool = True,
    state_partitions: int | None = None,
):
    """Start the stream over the Parquet files landing in ``source``.

    With ``until_caught_up`` the query processes everything available (in
    micro-batches of ``files_per_batch`` files, oldest first) and stops; otherwise
    the running StreamingQuery is returned.  ``state_partitions`` sets the
    number of state partitions of a new checkpoint (a restarted query keeps the
    number it was started with)."""
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)
    counts = sentiment_counts_stream(stream, late_delay)

    def write_snapshot(batch: DataFrame, epoch: int) -> None:
        version = new_version()
        rows = store.write(MIX_TABLE, batch, version)
        store.commit([(MIX_TABLE, version, rows)], PUBLISHED, "stream")

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", checkpoint)
        .queryName("headline_sentiment")
    )
    if until_caught_up:
        writer = writer.trigger(availableNow=True)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    if state_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        query = writer.start()  # the query runs on a copy of the session's settings
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    if until_caught_up:
        query.awaitTermination()
    return query
