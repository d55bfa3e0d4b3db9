"""Record consistency jobs (Con-ML-1): copies, resent rows, corrections and registries.

Scores come from a hash aggregate on hashes of the identity columns, whose
map-side partial step collapses copies before the shuffle. Row flags spare the
first row of every group in stored (arrival) order; only the positions of the
other copies are joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablequality.functions.columns import quoted, row_keys, trim_white_space
from tablequality.operators.consistency import COPIES, RecordConsistency
from tablequality.plans.common import INCOMING_COLUMNS, incoming, incoming_with_position
from tablequality.sources.store import BucketedTable, FileLog, job_folder
from tablequality.sources.tables import SCHEMAS, read_table

SCORE_COLUMNS = ("subject", "a", "b", "x")


def excess_copies(spark: SparkSession, data_dir: str, name: str = "excess") -> DataFrame:
    """Incoming readings with their stored position and an excess-copy flag."""
    df = incoming_with_position(spark, data_dir)
    return RecordConsistency(INCOMING_COLUMNS).predict(df, order_by=["_file", "_row"], name=name)


def duplicates_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every incoming row that is an excess copy of an earlier identical row."""
    return excess_copies(spark, data_dir).select("reading_id", "batch_id", "excess")


def duplicates_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming rows that are excess copies of an identical row (all columns)."""
    df = incoming(spark, data_dir)
    return RecordConsistency().fit(df).score(df).select(*SCORE_COLUMNS)


def duplicates_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of incoming rows repeating a reading_id already seen, whatever their values."""
    return RecordConsistency(["reading_id"]).score(incoming(spark, data_dir)).select(*SCORE_COLUMNS)


def duplicate_share_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of excess identical copies inside each load batch."""
    df = incoming(spark, data_dir)
    return RecordConsistency().fit(df).score(df, by="batch_id").select("batch_id", "a", "b", "x")


def duplicate_share_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each device's rows that repeat a reading_id already seen on that device."""
    scores = RecordConsistency(["reading_id"]).score(incoming(spark, data_dir), by="device_id")
    return scores.select("device_id", "a", "b", "x")


def conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids arriving in several versions that differ in more than batch_id.

    Two aggregates with partial steps: distinct versions per reading_id, then
    their number per reading_id.
    """
    df = incoming(spark, data_dir)
    version_cols = [c for c in INCOMING_COLUMNS if c != "batch_id"]
    version = row_keys([(quoted(c), df.schema[c].dataType) for c in version_cols])
    versions = df.groupBy("reading_id", *[k.alias(f"_k{i}") for i, k in enumerate(version)]).agg(
        F.count(F.lit(1)).alias("g"),
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    per_id = versions.groupBy("reading_id").agg(
        F.sum("g").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.min("first").alias("first_received"),
        F.max("last").alias("last_received"),
    )
    return per_id.where(F.col("versions") >= 2).select(
        "reading_id", F.col("rows").cast("long"), F.col("versions").cast("long"), "first_received", "last_received"
    )


def serial_key(serial):
    """Serial number compared without white space, case or the dash after a leading 'SN'."""
    trimmed = F.upper(trim_white_space(serial))
    return F.regexp_replace(trimmed, r"^SN-?", "SN-")


def device_registry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of device registrations whose normalised serial number repeats an earlier one."""
    devices = read_table(spark, data_dir, "devices").select(serial_key(F.col("serial_no")).alias("serial_key"))
    sizes = RecordConsistency(["serial_key"]).resolve().group_sizes(devices)
    return sizes.agg(
        F.lit("serial_no").alias("subject"),
        F.coalesce(F.sum(F.col(COPIES) - 1), F.lit(0)).cast("double").alias("a"),
        F.coalesce(F.sum(COPIES), F.lit(0)).cast("double").alias("b"),
        F.try_divide(F.sum(F.col(COPIES) - 1).cast("double"), F.sum(COPIES).cast("double")).alias("x"),
        F.count(F.lit(1)).alias("n_devices"),
    )


def copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every group of identical incoming rows stored more than once, with its number of copies.

    The hash aggregate collapses copies map-side, so a row resent a million
    times costs one row per task before the shuffle.
    """
    df = incoming(spark, data_dir)
    row = row_keys([(quoted(c), df.schema[c].dataType) for c in INCOMING_COLUMNS])
    keys = [k.alias(f"_k{i}") for i, k in enumerate(row)]
    sizes = df.groupBy("reading_id", "batch_id", "received_at", *keys).agg(F.count(F.lit(1)).alias("copies"))
    return sizes.where(F.col("copies") > 1).select("reading_id", "batch_id", "received_at", "copies")


def arrival_order(needed: Sequence[str] = ()) -> Column:
    """Orders the versions of a reading: by received_at (null oldest), then batch_id, then all other columns.

    The order holds every column but ``reading_id`` under its name, so the greatest one is the latest version itself. If only
    some columns are ``needed`` of it, the order ends with the last of them: versions tied up to there agree in all of them.
    """
    rest = [c for c in INCOMING_COLUMNS if c not in ("reading_id", "received_at", "batch_id")]
    if needed:
        rest = rest[: 1 + max(rest.index(c) for c in needed)]
    return F.struct(F.col("received_at").isNotNull().alias("received"), F.col("received_at"), F.col("batch_id"), *[F.col(c) for c in rest])


def latest_per_reading(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per reading_id: latest received_at (null oldest), then greatest batch_id.

    Rows still tied are ordered by their remaining columns, so the result never
    depends on partitioning. The maximum is an ordinary aggregate with a partial
    step, so a reading id sent many times costs one row per map task before
    the shuffle. ``within`` names columns that are the same in all versions of a
    reading. They are kept, and rows already dealt out by them stay where they are.
    """
    latest = df.groupBy(*within, "reading_id").agg(F.max(arrival_order()).alias("row"))
    return latest.select(*within, "reading_id", "row.*").select(*INCOMING_COLUMNS, *within)


#: Reading ids in one bucket of the curated table. Gateways number readings in the order of their time.
IDS_PER_BUCKET = 1_000_000
#: Rows for each reading of a bucket, beyond which copies are merged before the rows go to the one task of their bucket.
MOST_COPIES = 1.25


def upsert_curated_readings(spark: SparkSession, data_dir: str, ids_per_bucket: int = IDS_PER_BUCKET) -> DataFrame:
    """Merge incoming readings into the curated table of current rows; the latest arrival wins.

    A run reads only the files that came since the last one, and rewrites only the buckets of reading ids that they
    touch. New and current rows are merged at once, in the tasks that write their buckets. The merge is a max over an
    order, so merging the same rows again, or in several slices, gives the same table, and a run that stopped half-way is
    simply repeated.
    """
    folder = job_folder(spark, "curated_readings", data_dir)
    table = BucketedTable(spark, f"{folder}/table", SCHEMAS["incoming_readings"])
    merged = FileLog(spark, f"{folder}/merged_files")
    rows, files = merged.news(incoming(spark, data_dir))
    if files.isEmpty():
        return table.read()
    bucket = F.floor(F.col("reading_id") / ids_per_bucket)
    count = F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("reading_id").alias("readings")
    touched = {r["bucket"]: r["rows"] / r["readings"] for r in rows.groupBy(bucket.alias("bucket")).agg(*count).collect()}
    if crowded := [b for b, copies in touched.items() if copies > MOST_COPIES]:
        rows = rows.where(~bucket.isin(crowded)).unionByName(latest_per_reading(rows.where(bucket.isin(crowded))))
    # Hashes put some buckets into the same task, but only few if there are more tasks than buckets.
    placed = table.read(set(touched)).unionByName(rows).withColumn("bucket", bucket).repartition(4 * len(touched), "bucket")
    table.replace(latest_per_reading(placed, ["bucket"]))
    merged.take_in(files)
    return table.read()


# Reference SQL (DuckDB) for the jobs above, over the tables registered as
# views under their names.

_ALL = ", ".join(INCOMING_COLUMNS)

DUPLICATES_PREDICT_SQL = (
    "SELECT reading_id, batch_id, "
    f"CASE WHEN row_number() OVER (PARTITION BY {_ALL}) > 1 THEN 1.0 ELSE 0.0 END AS excess "
    "FROM incoming_readings"
)

DUPLICATES_SCORE_SQL = (
    "WITH t AS (SELECT count(*) AS b, (SELECT count(*) FROM (SELECT DISTINCT * FROM incoming_readings)) AS d "
    "FROM incoming_readings) "
    "SELECT 'table' AS subject, CAST(b - d AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, "
    "CASE WHEN b > 0 THEN (b - d) / b END AS x FROM t"
)

DUPLICATES_BY_KEY_SQL = (
    "WITH t AS (SELECT count(*) AS b, count(DISTINCT reading_id) AS d FROM incoming_readings) "
    "SELECT 'table' AS subject, CAST(b - d AS DOUBLE) AS a, CAST(b AS DOUBLE) AS b, "
    "CASE WHEN b > 0 THEN (b - d) / b END AS x FROM t"
)

DUPLICATE_SHARE_BY_BATCH_SQL = (
    f"WITH g AS (SELECT {_ALL}, count(*) AS g FROM incoming_readings GROUP BY ALL) "
    "SELECT batch_id, CAST(sum(g - 1) AS DOUBLE) AS a, CAST(sum(g) AS DOUBLE) AS b, sum(g - 1) / sum(g) AS x "
    "FROM g GROUP BY batch_id"
)

DUPLICATE_SHARE_BY_DEVICE_SQL = (
    "SELECT device_id, CAST(count(*) - count(DISTINCT reading_id) AS DOUBLE) AS a, CAST(count(*) AS DOUBLE) AS b, "
    "(count(*) - count(DISTINCT reading_id)) / count(*) AS x FROM incoming_readings GROUP BY device_id"
)

CONFLICTING_COPIES_SQL = (
    "WITH v AS (SELECT " + ", ".join(c for c in INCOMING_COLUMNS if c != "batch_id")
    + ", count(*) AS g, min(received_at) AS f, max(received_at) AS l FROM incoming_readings GROUP BY ALL) "
    "SELECT reading_id, CAST(sum(g) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS versions, "
    "min(f) AS first_received, max(l) AS last_received FROM v GROUP BY reading_id HAVING count(*) >= 2"
)

DEVICE_REGISTRY_DUPLICATES_SQL = (
    "WITH k AS (SELECT regexp_replace(upper(regexp_replace(serial_no, '^[\\s\\x{00A0}\\x{000B}]+|"
    "[\\s\\x{00A0}\\x{000B}]+$', '', 'g')), '^SN-?', 'SN-') AS key FROM devices) "
    "SELECT 'serial_no' AS subject, CAST(count(*) - count(DISTINCT key) AS DOUBLE) AS a, "
    "CAST(count(*) AS DOUBLE) AS b, (count(*) - count(DISTINCT key)) / count(*) AS x, "
    "CAST(count(DISTINCT key) AS BIGINT) AS n_devices FROM k"
)

UPSERT_CURATED_READINGS_SQL = (
    f"SELECT {_ALL} FROM (SELECT *, row_number() OVER (PARTITION BY reading_id "
    "ORDER BY received_at DESC NULLS LAST, batch_id DESC, "
    + ", ".join(f"{c} DESC NULLS LAST" for c in INCOMING_COLUMNS if c not in ("reading_id", "received_at", "batch_id"))
    + ") AS rn FROM incoming_readings) WHERE rn = 1"
)

COPY_GROUPS_SQL = (
    f"SELECT reading_id, batch_id, received_at, count(*) AS copies FROM incoming_readings "
    f"GROUP BY {_ALL} HAVING count(*) > 1"
)
