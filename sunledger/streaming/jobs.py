"""Streaming jobs over arriving files, each safe to stop and restart at any point.

* :func:`compile_runs_stream` appends arriving run files to the forecast
  cube.  The Parquet file sink commits each micro-batch through its own
  metadata log together with the source offsets in the checkpoint, so a
  restart neither loses nor duplicates a row.
* :func:`upsert_actuals_stream` keeps an actuals table current.  Each
  micro-batch is reduced to the latest revision per (site, period end) and
  merged into the date partitions it touches; the merge is a max over
  (updated_gmt, national first), which is idempotent, so replaying a batch
  after a failure changes nothing.
* :func:`error_by_horizon_stream` keeps running error sums per model and
  horizon.  Each micro-batch writes its partial sums under its own batch id
  (overwritten on replay), and the scores are the sum of all partials.
  :func:`compact_error_state` folds the partials up to a batch into a
  snapshot, so reads stay small however long the stream runs.

Copies of published rows may come in later files, so the scores keep the keys
of the rows seen as streaming state (in the checkpoint, one entry for each
file, init time and period end).  For a long history, set the session's state
store provider to RocksDB, which keeps that state on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.labels import model_of_source_file
from sunledger.functions.time import hours_between
from sunledger.operators.revisions import latest_revision
from sunledger.operators.runs import compile_runs
from sunledger.schemas import MODEL_RUNS, PUBLISHED_BACKTESTS, READINGS
from sunledger.session import materialize, path_exists, use_utc
from sunledger.sources.cube import read_cube


def _run(query, timeout_s: float | None) -> None:
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"streaming query {query.name} did not drain in {timeout_s}s")
    if query.exception() is not None:
        raise query.exception()


def compile_runs_stream(
    spark: SparkSession,
    landing: str,
    cube_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    timeout_s: float | None = None,
) -> None:
    """Compile every run file that has arrived in ``landing`` into the cube, then stop.

    Uses an ``availableNow`` trigger; schedule it, or run it with a
    processing-time trigger, to follow arrivals continuously.
    """
    use_utc(spark)
    reader = spark.readStream.schema(MODEL_RUNS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    cells = compile_runs(reader.parquet(landing)).withColumn("date", F.to_date("init_time_utc"))
    query = (
        cells.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("date")
        .trigger(availableNow=True)
        .start(cube_path)
    )
    _run(query, timeout_s)


def read_compiled_cube(spark: SparkSession, cube_path: str) -> DataFrame:
    """The cube written by :func:`compile_runs_stream` (committed files only)."""
    return read_cube(spark, cube_path)


ACTUALS_VALUES = ["generation_mw", "capacity_mwp", "installedcapacity_mwp"]


def _resolve_latest(df: DataFrame) -> DataFrame:
    """Latest revision per (site, period end); national rows win exact ties."""
    return latest_revision(
        df,
        keys=["gsp_id", "datetime_gmt"],
        order_column="updated_gmt",
        value_columns=["from_national", *ACTUALS_VALUES],
    )


def _merge_actuals(table_path: str, staging_root: str):
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # Two slots in turn: a batch's merged dates stay until the next but one
        # is staged.  A replayed batch that was staged completely is applied
        # again and not merged anew, as the table may be half replaced by then.
        slot = f"{staging_root}/slot-{batch_id % 2}"
        staged = f"{slot}/batch={batch_id}"
        if not (path_exists(spark, f"{slot}/_SUCCESS") and path_exists(spark, staged)):
            fresh = materialize(_resolve_latest(batch).withColumn("date", F.to_date("datetime_gmt")))
            merged = fresh.drop("date")
            if path_exists(spark, table_path):
                current = spark.read.parquet(table_path).join(fresh.select("date").distinct(), "date", "left_semi")
                merged = _resolve_latest(current.drop("date").unionByName(merged))
            (
                merged.withColumn("date", F.to_date("datetime_gmt"))
                .withColumn("batch", F.lit(batch_id))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("batch")
                .parquet(slot)
            )
        if path_exists(spark, staged):
            (
                spark.read.parquet(staged)
                .repartition("date")
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("date")
                .parquet(table_path)
            )

    return merge


def upsert_actuals_stream(
    spark: SparkSession,
    national_landing: str,
    site_landing: str,
    table_path: str,
    checkpoint: str,
    timeout_s: float | None = None,
) -> None:
    """Merge arriving national and site readings into the actuals table, then stop."""
    use_utc(spark)
    national = spark.readStream.schema(READINGS).parquet(national_landing).withColumn("from_national", F.lit(True))
    sites = spark.readStream.schema(READINGS).parquet(site_landing).withColumn("from_national", F.lit(False))
    readings = national.unionByName(sites)
    query = (
        readings.writeStream.foreachBatch(_merge_actuals(table_path, f"{checkpoint}/staging"))
        .option("checkpointLocation", f"{checkpoint}/offsets")
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)


def read_actuals_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The current actuals table: one row per (site, period end)."""
    return spark.read.parquet(table_path).select(
        "gsp_id", "datetime_gmt", *ACTUALS_VALUES, "updated_gmt"
    )


def _score_partials(actuals: DataFrame, partials_root: str):
    def score(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("model", model_of_source_file("source_file"))
        joined = rows.join(
            actuals.select(F.col("datetime_gmt").alias("end_datetime_utc"), F.col("generation_mw").alias("_actual")),
            "end_datetime_utc",
        )
        error = F.col("generation_mw") - F.col("_actual")
        partial = joined.groupBy(
            "model",
            hours_between("forecasting_creation_datetime_utc", "end_datetime_utc").alias("forecast_horizon_hours"),
        ).agg(
            F.sum(F.abs(error)).alias("sum_abs_error"),
            F.sum(error).alias("sum_error"),
            F.count(error).alias("n"),
        )
        partial.write.mode("overwrite").parquet(f"{partials_root}/partials/batch={batch_id}")

    return score


def error_by_horizon_stream(
    spark: SparkSession,
    published_landing: str,
    actuals: DataFrame,
    state_path: str,
    checkpoint: str,
    timeout_s: float | None = None,
) -> None:
    """Fold arriving published rows into running error sums per model and horizon, then stop.

    ``actuals`` is a static table of national actuals, one row per
    ``datetime_gmt`` (latest revision).
    """
    use_utc(spark)
    rows = spark.readStream.schema(PUBLISHED_BACKTESTS).parquet(published_landing)
    query = (
        rows.dropDuplicates(["source_file", "forecasting_creation_datetime_utc", "end_datetime_utc"])
        .writeStream.foreachBatch(_score_partials(actuals, state_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    _run(query, timeout_s)


def _latest_snapshot(spark: SparkSession, state_path: str) -> int:
    """Batch id covered by the newest snapshot, or -1 when there is none."""
    if not path_exists(spark, f"{state_path}/snapshots"):
        return -1
    upto = spark.read.parquet(f"{state_path}/snapshots").agg(F.max("upto")).first()[0]
    return -1 if upto is None else int(upto)


def _current_partials(spark: SparkSession, state_path: str) -> DataFrame:
    """The newest snapshot plus the partial sums written after it."""
    upto = _latest_snapshot(spark, state_path)
    partials = spark.read.parquet(f"{state_path}/partials").filter(F.col("batch") > upto).drop("batch")
    if upto >= 0:
        snapshot = spark.read.parquet(f"{state_path}/snapshots").filter(F.col("upto") == upto).drop("upto")
        partials = partials.unionByName(snapshot)
    return partials


def _sum_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("model", "forecast_horizon_hours").agg(
        F.sum("sum_abs_error").alias("sum_abs_error"), F.sum("sum_error").alias("sum_error"), F.sum("n").alias("n")
    )


def compact_error_state(spark: SparkSession, state_path: str) -> int:
    """Fold every partial written so far into a new snapshot; returns the batch it covers.

    Partials are never removed; readers skip those a snapshot covers
    (partition pruning on the batch id).  Safe while the stream runs: a
    batch written after the fold is read as a partial.
    """
    upto = spark.read.parquet(f"{state_path}/partials").agg(F.max("batch")).first()[0]
    prev = _latest_snapshot(spark, state_path)
    if upto is None or int(upto) <= prev:
        return prev
    upto = int(upto)
    fresh = spark.read.parquet(f"{state_path}/partials").filter(
        (F.col("batch") > prev) & (F.col("batch") <= upto)
    ).drop("batch")
    if prev >= 0:
        fresh = fresh.unionByName(
            spark.read.parquet(f"{state_path}/snapshots").filter(F.col("upto") == prev).drop("upto")
        )
    _sum_partials(fresh).write.mode("overwrite").parquet(f"{state_path}/snapshots/upto={upto}")
    return upto


def read_error_by_horizon(spark: SparkSession, state_path: str) -> DataFrame:
    """Running MAE and MBE per model and horizon from the snapshot and the partials after it."""
    sums = _sum_partials(_current_partials(spark, state_path))
    return sums.select(
        "model",
        "forecast_horizon_hours",
        F.try_divide(F.col("sum_abs_error"), F.col("n")).alias("mae"),
        F.try_divide(F.col("sum_error"), F.col("n")).alias("mbe"),
    )


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

# Final state of the upserted actuals table after every reading has arrived.
ACTUALS_UPSERT_SQL = """
WITH readings AS (
    SELECT *, TRUE AS from_national FROM national_readings
    UNION ALL
    SELECT *, FALSE FROM site_readings
)
SELECT gsp_id, datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp, updated_gmt
FROM (
    SELECT *, row_number() OVER (PARTITION BY gsp_id, datetime_gmt ORDER BY updated_gmt DESC, from_national DESC) AS rn
    FROM readings
)
WHERE rn = 1
"""
