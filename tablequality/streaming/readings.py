"""Structured Streaming jobs over incoming readings as they arrive.

The incoming table is read as a file stream: one Parquet file, or a folder to
which files are added. Bounds and profiles are learned from the trusted table
when a stream first starts and are stored beside its checkpoint, so that a
restarted stream goes on with the same ones.

Counts add up, so the aggregating streams keep no state and need no watermark:
each micro-batch writes the counts of its own rows per window, and a window's
value is their sum. A row counts however late it comes, and one clock that runs
ahead drops nothing.

Sinks are exactly-once across restarts. Append streams use Spark's file sink,
whose metadata log records every committed micro-batch. The others write to a
:class:`RunLog` labelled with the micro-batch id, so a replayed micro-batch is
skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablequality.operators.accuracy import RangeAccuracy, RangeModel
from tablequality.operators.completeness import PROFILE_SCHEMA, ValueOccurrence, score_counts
from tablequality.plans.occurrences import OCCURRENCE_SCORE_DAILY_SQL
from tablequality.plans.ranges import INSIDE, range_score_sql
from tablequality.plans.common import INCOMING_COLUMNS, learned_ranges, trusted
from tablequality.sources.store import RunLog, job_folder, read_or_empty
from tablequality.sources.tables import MEASURED, SCHEMAS

#: Enough files for a micro-batch to keep a cluster busy, few enough to commit now and then.
FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession, data_dir: str, table: str = "incoming_readings", files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """``table`` under ``data_dir``, a file or a folder of files, as a stream."""
    stream = spark.readStream.schema(SCHEMAS[table]).option("maxFilesPerTrigger", files_per_trigger)
    # Spark streams a single file only when a pattern names it.
    return stream.parquet(f"{data_dir.rstrip('/')}/{table}.parque[t]")


_EPOCH_NTZ = "1970-01-01 00:00:00"


def wall_clock_instant(ts: Column) -> Column:
    """A time-zone-free timestamp as the instant with the same wall clock in UTC.

    Watermarks and windows need a time-zone aware timestamp; reading the wall
    clock as UTC keeps hour and day windows on wall-clock boundaries whatever
    the session time zone.
    """
    micros = F.timestamp_diff("MICROSECOND", F.lit(_EPOCH_NTZ).cast("timestamp_ntz"), ts)
    return F.timestamp_micros(micros)


def instant_wall_clock(instant: Column) -> Column:
    """Inverse of :func:`wall_clock_instant`."""
    micros = F.timestamp_diff("MICROSECOND", F.timestamp_micros(F.lit(0)), instant)
    return F.timestamp_add("MICROSECOND", micros, F.lit(_EPOCH_NTZ).cast("timestamp_ntz"))


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream that processes all data available now, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _log_counts(log: RunLog, count: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch: int) -> None:
        log.append(count(batch), label=str(epoch))

    return write


def _stored(spark: SparkSession, path: str, schema: str, learn: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, learned and written on the first call only."""
    columns = T.DataType.fromDDL(schema)
    if read_or_empty(spark, path, columns).isEmpty():
        learn().write.mode("overwrite").parquet(path)
    return read_or_empty(spark, path, columns)


def stored_ranges(spark: SparkSession, data_dir: str, folder: str) -> RangeModel:
    """The trusted bounds that the stream in ``folder`` started with."""
    rows = _stored(
        spark, f"{folder}/bounds", "subject string, low double, high double",
        lambda: learned_ranges(spark, data_dir).profile(spark),
    ).collect()
    low, high = ({r["subject"]: r[side] for r in rows} for side in ("low", "high"))
    return RangeAccuracy(MEASURED, low=low, high=high).resolve()


def _bad_columns(model, df: DataFrame) -> Column:
    outside = model.outside(df)
    names = F.array(*[F.when(F.coalesce(outside[c], F.lit(False)), F.lit(c)) for c in MEASURED])
    return F.filter(names, lambda n: n.isNotNull())


def stream_out_of_range_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every streamed reading with a measured value outside the trusted bounds, sent to a quarantine sink."""
    folder = job_folder(spark, "stream_out_of_range", data_dir)
    model = stored_ranges(spark, data_dir, folder)
    stream = read_stream(spark, data_dir)
    flagged = stream.select("reading_id", "batch_id", "ts", _bad_columns(model, stream).alias("bad_columns"))
    out = flagged.where(F.size("bad_columns") > 0)
    run_to_end(out.writeStream.format("parquet").option("path", f"{folder}/sink"), f"{folder}/checkpoint")
    return read_or_empty(spark, f"{folder}/sink", out.schema)


#: How long after the first arrival of a reading its copies and corrections may come.
COPIES_WITHIN = "30 days"


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first arrival of each reading_id from the stream; later copies and corrections are dropped.

    Spark's keyed state remembers the ids of the last 30 days, so a micro-batch costs the same however long the stream
    has run. Time is that of the micro-batch, so no clock of a device or file can make it forget an id or drop a reading.
    The state tells which ids are new, and of their rows in the micro-batch the first in order of arrival is kept. The kept rows are
    appended as one committed run labelled with the micro-batch id.
    """
    folder = job_folder(spark, "stream_dedupe", data_dir)
    sink = RunLog(spark, f"{folder}/sink", SCHEMAS["incoming_readings"])
    place = F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index")
    stream = read_stream(spark, data_dir)
    rows = stream.select("reading_id", F.struct(*INCOMING_COLUMNS).alias("row"), place.alias("place"), F.lit(False).alias("new"))
    arrivals = stream.select("reading_id", F.current_timestamp().alias("arrived"))
    new = arrivals.withWatermark("arrived", COPIES_WITHIN).dropDuplicatesWithinWatermark(["reading_id"]).select("reading_id", F.lit(True).alias("new"))

    def write(batch: DataFrame, epoch: int) -> None:
        # Dealt out by id first, rows are sorted in parts of the micro-batch, not a whole file at a time.
        first = batch.repartition("reading_id").groupBy("reading_id").agg(F.min_by("row", "place").alias("row"), F.max("new").alias("new"))
        sink.append(first.where("new").select("row.*"), label=str(epoch))

    run_to_end(rows.unionByName(new, allowMissingColumns=True).writeStream.foreachBatch(write), f"{folder}/checkpoint")
    return sink.read().select(*INCOMING_COLUMNS)


_HOURLY = T.StructType(
    [T.StructField("window_start", T.TimestampType())]
    + [T.StructField(f"{c}_{p}", T.LongType()) for c in MEASURED for p in ("a", "b")]
)


def stream_range_score_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly range scores of the incoming stream, late rows included, kept up to date in a table."""
    folder = job_folder(spark, "stream_range_hourly", data_dir)
    model = stored_ranges(spark, data_dir, folder)

    def count(batch: DataFrame) -> DataFrame:
        aggs = []
        for c, condition in model.conditions(batch).items():
            aggs += [F.count_if(condition == F.lit(1.0)).alias(f"{c}_a"), F.count(condition).alias(f"{c}_b")]
        hourly = batch.groupBy(F.window(wall_clock_instant(F.col("ts")), "1 hour").alias("w")).agg(*aggs)
        return hourly.select(F.col("w.start").alias("window_start"), *[f.name for f in _HOURLY.fields[1:]])

    log = RunLog(spark, f"{folder}/sink", _HOURLY)
    run_to_end(read_stream(spark, data_dir).writeStream.foreachBatch(_log_counts(log, count)), f"{folder}/checkpoint")
    sums = [F.sum(f.name).alias(f.name) for f in _HOURLY.fields[1:]]
    current = log.read().groupBy("window_start").agg(*sums)
    structs = [
        F.struct(F.lit(c).alias("subject"), F.col(f"{c}_a").cast("double").alias("a"),
                 F.col(f"{c}_b").cast("double").alias("b"))
        for c in MEASURED
    ]
    long = current.select(instant_wall_clock(F.col("window_start")).alias("window_start"), F.inline(F.array(*structs)))
    return long.select("window_start", "subject", "a", "b", F.try_divide("a", "b").alias("x"))


_DAILY_STATUS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("value", T.StringType()),
        T.StructField("k", T.LongType()),
    ]
)


def stream_status_occurrence_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily status occurrence completeness of the stream against trusted proportions.

    Each micro-batch writes its counts per (day, status), null included so that
    the day's row count is known; the score is computed from their sums and the
    trusted profile, which stays a DataFrame.
    """
    folder = job_folder(spark, "stream_status_daily", data_dir)
    profile = _stored(
        spark, f"{folder}/profile", PROFILE_SCHEMA, lambda: ValueOccurrence(["status"]).fit(trusted(spark, data_dir)).profile
    )

    def count(batch: DataFrame) -> DataFrame:
        day = F.window(wall_clock_instant(F.col("ts")), "1 day").alias("w")
        daily = batch.groupBy(day, F.col("status").alias("value")).agg(F.count(F.lit(1)).alias("k"))
        return daily.select(F.to_date(instant_wall_clock(F.col("w.start"))).alias("day"), "value", "k")

    log = RunLog(spark, f"{folder}/sink", _DAILY_STATUS)
    run_to_end(read_stream(spark, data_dir).writeStream.foreachBatch(_log_counts(log, count)), f"{folder}/checkpoint")
    counts = log.read().groupBy("day", "value").agg(F.sum("k").alias("k"))
    counts = counts.select(
        "day",
        F.lit("status").alias("subject"),
        "value",
        F.when(F.col("value").isNotNull(), F.col("k")).otherwise(F.lit(0)).alias("k"),
        F.col("k").alias("rows"),
    )
    scored = score_counts(spark, counts, profile, ["status"], by=["day"])
    return scored.select("day", "a", "b", "x")



# Reference SQL (DuckDB) for the final state of the streams above, equal to
# the batch answer, over the tables registered as views under their names.

STREAM_RANGE_SCORE_HOURLY_SQL = range_score_sql(INSIDE, "date_trunc('hour', ts)", "window_start")

STREAM_STATUS_OCCURRENCE_DAILY_SQL = OCCURRENCE_SCORE_DAILY_SQL

STREAM_DEDUPE_READINGS_SQL = (
    f"SELECT {', '.join(INCOMING_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY pos) "
    "AS rn FROM (SELECT *, row_number() OVER () AS pos FROM incoming_readings)) WHERE rn = 1"
)

STREAM_OUT_OF_RANGE_ROWS_SQL = (
    "WITH b AS (SELECT " + ", ".join(
        f"min({c}) FILTER (WHERE NOT isnan({c})) AS {c}_lo, max({c}) FILTER (WHERE NOT isnan({c})) AS {c}_hi"
        for c in MEASURED
    ) + " FROM trusted_readings), r AS (SELECT reading_id, batch_id, ts, list_filter(["
    + ", ".join(
        f"CASE WHEN {c} IS NOT NULL AND NOT isnan({c}) AND ({c} < {c}_lo OR {c} > {c}_hi) THEN '{c}' END"
        for c in MEASURED
    ) + "], lambda n: n IS NOT NULL) AS bad_columns FROM incoming_readings, b) "
    "SELECT * FROM r WHERE len(bad_columns) > 0"
)
