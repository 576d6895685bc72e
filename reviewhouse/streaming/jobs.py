"""Structured Streaming versions of the incremental warehouse loads.

Every stream reads files as they land in a folder, processes each
micro-batch with ``foreachBatch`` and commits the result to the table store
with the stream's id and the batch number as token.  Spark records the files of each batch in the
checkpoint before running it, so after a stop the restarted query replays
an unfinished batch with the same id and the same files; the store skips
ids it already committed.  Together that gives exactly-once tables without
any manual clean-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewhouse.functions.parsing import parse_datetime, parse_whole_number
from reviewhouse.operators.constraints import conform
from reviewhouse.operators.keys import occurrence_keys
from reviewhouse.plans import activity, incremental, keyphrases
from reviewhouse.schemas import RAW_CHECKIN, RAW_REVIEW, RAW_TIP, REVIEW_KEYWORDS, REVIEW_TEXT, REVIEWS, TIPS
from reviewhouse.sources.store import TableStore


def read_landing(
    spark: SparkSession, landing: str, schema: T.StructType, files_per_batch: int = 1, fmt: str = "parquet"
) -> DataFrame:
    """A stream of the files landing in a folder, a few files per micro-batch."""
    return (
        spark.readStream.format(fmt)
        .schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .load(landing)
    )


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _token(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A batch's identity: the id that Spark keeps in the stream's checkpoint, and the batch number.

    Batch numbers start anew with every checkpoint, also with a new one at the same path.
    """
    stream = spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first().id
    return f"stream-{stream}-batch-{batch_id:012d}"


def _replayed(store: TableStore, table: str, batch: DataFrame, token: str) -> bool:
    """True when ``token`` is already committed to ``table``.

    A replayed micro-batch is still run through Spark's ``noop`` sink, so
    stateful operators upstream (deduplication) commit their state for
    that batch as Spark expects; nothing is written again.
    """
    if token not in store.tokens(table):
        return False
    batch.write.format("noop").mode("overwrite").save()
    return True


def daily_checkins_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
    table: str = "checkins", available_now: bool = True,
) -> StreamingQuery:
    """Keep daily valid check-in counts current as raw check-in rows land.

    Each micro-batch's counts are added into the stored table by key, the
    same merge as the batch-wise incremental load.
    """
    stream = read_landing(spark, landing, RAW_CHECKIN)

    def merge(batch: DataFrame, batch_id: int) -> None:
        incremental.add_checkin_batch(store, table, batch, _token(spark, checkpoint, batch_id))

    return _start(stream, merge, checkpoint, available_now)


def review_partials_table(store: TableStore, table: str = "business_year_partials") -> DataFrame:
    """Per-business yearly review count and mean rating from the stored partials."""
    partials = store.read(table).groupBy("business_id", "year").agg(
        F.sum("review_count").alias("review_count"),
        F.sum("stars_total").alias("stars_total"),
        F.sum("stars_n").alias("stars_n"),
    )
    return partials.select(
        "business_id", "year", "review_count",
        F.when(F.col("stars_n") > 0, F.col("stars_total").cast("double") / F.col("stars_n")).alias("stars"),
    )


def business_year_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
    table: str = "business_year_partials", available_now: bool = True,
) -> StreamingQuery:
    """Keep per-business yearly review counts and mean ratings current.

    Redelivered reviews are dropped by streaming deduplication on
    review_id, so late rows count once whenever they arrive.  Its state keeps
    every review id (on a cluster, in RocksDB: ``session.CLUSTER_CONF``).
    Each batch appends
    its additive partials (count, star total, star count);
    readers add them up, and every few batches they are folded into one
    version, so a batch costs work in proportion to the batch.
    """
    reviews = read_landing(spark, landing, RAW_REVIEW).where(F.col("date").isNotNull())
    fresh = reviews.dropDuplicates(["review_id"])

    def merge(batch: DataFrame, batch_id: int) -> None:
        token = _token(spark, checkpoint, batch_id)
        if _replayed(store, table, batch, token):
            return
        partials = batch.groupBy("business_id", F.year("date").alias("year")).agg(
            F.count(F.lit(1)).alias("review_count"),
            F.sum("stars").cast("long").alias("stars_total"),
            F.count("stars").alias("stars_n"),
        )
        if store.exists(table) and store.pending(table) + 1 >= incremental.COMPACT_EVERY:
            folded = store.read(table).unionByName(partials).groupBy("business_id", "year").agg(
                F.sum("review_count").alias("review_count"),
                F.sum("stars_total").alias("stars_total"),
                F.sum("stars_n").alias("stars_n"),
            )
            store.overwrite(table, folded, token=token)
        else:
            store.append(table, partials, token=token)

    return _start(fresh, merge, checkpoint, available_now)


def review_landing_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
    table: str = "reviews", available_now: bool = True,
) -> StreamingQuery:
    """Land streamed review deliveries in the reviews table exactly once each.

    Streaming deduplication on review_id drops redeliveries, also across
    restarts because its state lives in the checkpoint.  Reviews without a
    date are kept.
    """
    fresh = read_landing(spark, landing, RAW_REVIEW).dropDuplicates(["review_id"])

    def append(batch: DataFrame, batch_id: int) -> None:
        token = _token(spark, checkpoint, batch_id)
        if not _replayed(store, table, batch, token):
            store.append(table, conform(batch, REVIEWS), token=token)

    return _start(fresh, append, checkpoint, available_now)


def clean_tips_stream(
    spark: SparkSession, landing: str, business_location: DataFrame, store: TableStore, checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Clean, key and check tips as they land, setting rejected tips aside.

    ``business_location`` is a fixed table.  Tip ids are content keys salted
    with the stream and batch id, so identical tips in different batches get different
    ids and a replayed batch gets the same ids again.
    """
    stream = read_landing(spark, landing, RAW_TIP)

    def process(batch: DataFrame, batch_id: int) -> None:
        token = _token(spark, checkpoint, batch_id)
        kept = activity.kept_tips(batch, business_location).select(*activity.RAW_TIP_COLUMNS)
        keyed = occurrence_keys(kept, activity.RAW_TIP_COLUMNS, "tip_id", salt=F.lit(token))
        typed = keyed.select(
            "tip_id", "business_id",
            parse_whole_number("compliment_count").alias("compliment_count"),
            parse_datetime("date").alias("date"),
            "text", "user_id",
        )
        store.append("tips", conform(typed, TIPS), token=token)
        store.append("tip_quarantine", activity.tip_quarantine(batch, business_location), token=token)

    return _start(stream, process, checkpoint, available_now)


def keyphrase_stream(
    spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
    table: str = "review_keywords", available_now: bool = True,
) -> StreamingQuery:
    """Extract keyphrases of review texts as they land and append them to the sidecar.

    A text delivered again in a later batch is dropped by streaming
    deduplication on review_id, so the sidecar holds one list per review.
    """
    texts = read_landing(spark, landing, REVIEW_TEXT).dropDuplicates(["review_id"])

    def extract(batch: DataFrame, batch_id: int) -> None:
        token = _token(spark, checkpoint, batch_id)
        if _replayed(store, table, batch, token):
            return
        # The extraction reads the batch more than once; keeping it cached
        # runs the upstream deduplication once per batch.
        batch.persist()
        try:
            store.append(table, conform(keyphrases.extract_keyphrases(batch), REVIEW_KEYWORDS), token=token)
        finally:
            batch.unpersist()

    return _start(texts, extract, checkpoint, available_now)
