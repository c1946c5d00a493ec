"""Audits and combinations of published backtests (from ``published_backtests``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.labels import model_of_source_file
from sunledger.functions.time import time_span
from sunledger.operators import evaluate as ev
from sunledger.operators import quality as qa
from sunledger.operators import setops
from sunledger.operators import runfill
from sunledger.session import new_work_dir, report, use_utc
from sunledger.sources.cube import read_versioned, write_versioned
from sunledger.sources.files import read_forecast_files, write_csv
from sunledger.sources.tables import read_table

INIT = "forecasting_creation_datetime_utc"
PUBLISHED_ROW = [
    "source_file",
    INIT,
    "start_datetime_utc",
    "end_datetime_utc",
    "capacity_mwp",
    "generation_mw",
    "generation_mw_p10",
    "generation_mw_p90",
]


def published(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published backtests table, read with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    return read_table(spark, data_dir, "published_backtests")


def default_file_pair(pub: DataFrame) -> tuple[str, str]:
    """Two files to combine when none are named: the first model split over two
    files (its first two by name), else the first two files by name.

    Reads only the distinct file names (one per published file).
    """
    named = pub.select("source_file", model_of_source_file("source_file").alias("m")).distinct().collect()
    files = sorted(r["source_file"] for r in named)
    if len(files) < 2:
        raise ValueError("need at least two published files")
    by_model: dict[str, list[str]] = {}
    for r in sorted(named, key=lambda r: r["source_file"]):
        by_model.setdefault(r["m"], []).append(r["source_file"])
    for model in sorted(by_model):
        if len(by_model[model]) >= 2:
            return by_model[model][0], by_model[model][1]
    return files[0], files[1]


def find_init_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inits whose next init in the same file is not 30 minutes later."""
    return qa.find_gaps(published(spark, data_dir))


def write_init_gaps(gaps: DataFrame, path: str) -> None:
    """Headed CSV of the gap list, ordered by file and init time."""
    write_csv(gaps, path, order_by=["source_file", INIT], gzip=False, mode="overwrite")


def gap_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of gaps of each length per file."""
    return qa.gap_histogram(find_init_gaps(spark, data_dir))


def rows_per_init_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows (not runs) of each published file per UTC init year, repeats included."""
    return qa.rows_per_init_year(published(spark, data_dir))


def horizon_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each published file per horizon in hours, odd horizons included."""
    return qa.horizon_histogram(published(spark, data_dir))


def daily_mean_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted mean capacity of each published file per UTC init date."""
    return qa.daily_mean_capacity(published(spark, data_dir))


def daily_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of each published file per init date over its whole date range, 0 for empty days."""
    return qa.daily_row_counts(published(spark, data_dir))


def nth_init_run(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n-th (from 0, default 10) distinct init time of each published file."""
    return qa.nth_init(published(spark, data_dir), n)


def forecast_integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: rows, distinct inits, distinct period starts, whether any value is missing."""
    return qa.integrity_summary(published(spark, data_dir))


def central_forecast_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published rows without the p10 and p90 quantiles."""
    return published(spark, data_dir).drop("generation_mw_p10", "generation_mw_p90")


def run_trace(spark: SparkSession, data_dir: str, source_file: str | None = None, init: dt.datetime | None = None) -> DataFrame:
    """One published run in target order.  Without arguments: the earliest run of the first file by name."""
    pub = published(spark, data_dir)
    source_file = source_file or pub.agg(F.min("source_file")).first()[0]
    init = init or time_span(_file(pub, source_file), INIT)[0]
    return qa.run_trace(pub, source_file, init)


def unexpected_horizon_rows(spark: SparkSession, data_dir: str, lo_hours: float = 0, hi_hours: float = 48) -> DataFrame:
    """Published rows whose horizon is outside [lo, hi] hours (default 0-48) or missing."""
    return qa.unexpected_horizons(published(spark, data_dir), lo_hours, hi_hours)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing count of every published column and its share of all cells."""
    return qa.null_profile(published(spark, data_dir))


def load_forecast_archive(spark: SparkSession, files: str, archive: str) -> DataFrame:
    """Load the versioned forecast files in the folder ``files`` into the table ``archive``; returns that table.

    The table is partitioned by version, so loading a version again replaces it alone.
    """
    use_utc(spark)
    write_versioned(read_forecast_files(spark, files), archive)
    return read_versioned(spark, archive)


def published_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per published file: rows, inits, gaps, missing cells, repeats, odd horizons."""
    return qa.quality_report(published(spark, data_dir))


def common_init_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Init times that every published model has."""
    return ev.common_init_times(published(spark, data_dir))


def _file(pub: DataFrame, name: str) -> DataFrame:
    return pub.filter(F.col("source_file") == name)


def concat_disjoint_backtests(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Rows of files ``a`` and ``b``; raises :class:`setops.SharedInitTimesError` when they share an init time."""
    pub = published(spark, data_dir).select(*PUBLISHED_ROW)
    if a is None or b is None:
        a, b = default_file_pair(pub)
    return setops.concat_disjoint(_file(pub, a), _file(pub, b))


def write_concat_disjoint(a: DataFrame, b: DataFrame, path: str) -> None:
    """Write the combined table ordered by init, then horizon; raise without writing on overlap."""
    combined = setops.concat_disjoint(a, b)
    write_csv(combined, path, order_by=[INIT, "end_datetime_utc"], gzip=True, mode="errorifexists")


def merge_backtest_variants(spark: SparkSession, data_dir: str, a: str | None = None, b: str | None = None) -> DataFrame:
    """Variants ``a`` then ``b``, dropping runs of ``b`` identical to ``a``'s.

    The init times that the two share are reported as a table, whose path is
    logged.
    """
    pub = published(spark, data_dir)
    if a is None or b is None:
        a, b = default_file_pair(pub)
    report(setops.shared_init_times(_file(pub, a), _file(pub, b)), "shared init times")
    return setops.merge_variants(_file(pub, a), _file(pub, b))


def shared_init_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every init time that two published files share, and whether their runs agree."""
    return setops.shared_runs(published(spark, data_dir))


def latest_forecast_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file and period, the last forecast made before the period began."""
    made = published(spark, data_dir).select(*PUBLISHED_ROW).filter(F.col(INIT) <= F.col("start_datetime_utc"))
    period = ["source_file", "start_datetime_utc", "end_datetime_utc"]
    values = [c for c in PUBLISHED_ROW if c not in period]
    last = made.groupBy(*period).agg(F.max(F.struct(*values)).alias("last"))
    return last.select("*", "last.*").select(*PUBLISHED_ROW)


def fill_missing_runs(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Each published backtest completed to one run every half hour, from the run before a missing one.

    Written to ``path`` (a new work folder by default) in order of file, init
    time and horizon, and read back.  Missing runs that stay empty are reported
    as a table, whose path is logged.
    """
    pub = published(spark, data_dir).select(*PUBLISHED_ROW)
    path = path or new_work_dir(spark, "completed-backtests")
    order = ["source_file", INIT, "end_datetime_utc"]
    filled = runfill.fill_missing_runs(pub)
    filled.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    report(runfill.runs_left_empty(pub), "runs left empty")
    return spark.read.schema(filled.schema).parquet(path)


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "find_init_gaps",
    "gap_length_histogram",
    "rows_per_init_year",
    "horizon_histogram",
    "daily_mean_capacity",
    "daily_row_counts",
    "nth_init_run",
    "forecast_integrity_summary",
    "central_forecast_only",
    "run_trace",
    "unexpected_horizon_rows",
    "null_profile",
    "published_quality_report",
    "common_init_times",
    "concat_disjoint_backtests",
    "merge_backtest_variants",
    "shared_init_report",
    "latest_forecast_series",
    "fill_missing_runs",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

HOURS_SQL = "(epoch_us(end_datetime_utc) - epoch_us(forecasting_creation_datetime_utc)) / 3600000000.0"
MODEL_SQL = (
    "regexp_extract(source_file, 'model_name_1=(.*?)__model_version_1=', 1) || ' ' || "
    "regexp_extract(source_file, 'model_version_1=(.*?)__', 1)"
)

INIT_GAPS_CTE = """
runs AS (SELECT DISTINCT source_file, forecasting_creation_datetime_utc FROM published_backtests),
nx AS (
    SELECT source_file, forecasting_creation_datetime_utc,
           lead(forecasting_creation_datetime_utc) OVER (PARTITION BY source_file ORDER BY forecasting_creation_datetime_utc)
           AS next_forecasting_creation_datetime_utc
    FROM runs
),
gaps AS (
    SELECT *, CAST((epoch_us(next_forecasting_creation_datetime_utc) - epoch_us(forecasting_creation_datetime_utc))
                   // 60000000 AS BIGINT) AS gap_mins
    FROM nx WHERE next_forecasting_creation_datetime_utc IS NOT NULL
)"""

FIND_INIT_GAPS_SQL = f"WITH {INIT_GAPS_CTE} SELECT * FROM gaps WHERE gap_mins <> 30"

GAP_LENGTH_HISTOGRAM_SQL = f"""
WITH {INIT_GAPS_CTE}
SELECT source_file, gap_mins, count(*) AS gaps FROM gaps WHERE gap_mins <> 30 GROUP BY ALL
"""

ROWS_PER_INIT_YEAR_SQL = """
SELECT source_file, CAST(year(forecasting_creation_datetime_utc AT TIME ZONE 'UTC') AS INTEGER) AS init_year,
       count(*) AS rows
FROM published_backtests GROUP BY ALL
"""

HORIZON_HISTOGRAM_SQL = f"""
SELECT source_file, {HOURS_SQL} AS horizon_hours, count(*) AS rows FROM published_backtests GROUP BY ALL
"""

DAILY_MEAN_CAPACITY_SQL = """
SELECT source_file, CAST(forecasting_creation_datetime_utc AT TIME ZONE 'UTC' AS DATE) AS init_date,
       avg(capacity_mwp) AS mean_capacity_mwp
FROM published_backtests GROUP BY ALL
"""

DAILY_ROW_COUNTS_SQL = """
WITH c AS (
    SELECT source_file, CAST(forecasting_creation_datetime_utc AT TIME ZONE 'UTC' AS DATE) AS init_date, count(*) AS rows
    FROM published_backtests GROUP BY ALL
),
d AS (
    SELECT source_file, CAST(unnest(generate_series(min(init_date), max(init_date), INTERVAL 1 DAY)) AS DATE) AS init_date
    FROM c GROUP BY source_file
)
SELECT d.source_file, d.init_date, coalesce(c.rows, 0) AS rows FROM d LEFT JOIN c USING (source_file, init_date)
"""

NTH_INIT_RUN_SQL = """
SELECT source_file, forecasting_creation_datetime_utc FROM (
    SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY forecasting_creation_datetime_utc) AS i
    FROM (SELECT DISTINCT source_file, forecasting_creation_datetime_utc FROM published_backtests)
) WHERE i = 11
"""

FORECAST_INTEGRITY_SUMMARY_SQL = """
SELECT source_file, count(*) AS rows, count(DISTINCT forecasting_creation_datetime_utc) AS init_times,
       count(DISTINCT start_datetime_utc) AS period_starts,
       bool_or(source_file IS NULL OR forecasting_creation_datetime_utc IS NULL OR start_datetime_utc IS NULL
               OR end_datetime_utc IS NULL OR capacity_mwp IS NULL OR generation_mw IS NULL
               OR generation_mw_p10 IS NULL OR generation_mw_p90 IS NULL) AS has_missing
FROM published_backtests GROUP BY source_file
"""

CENTRAL_FORECAST_ONLY_SQL = """
SELECT source_file, forecasting_creation_datetime_utc, start_datetime_utc, end_datetime_utc, capacity_mwp, generation_mw
FROM published_backtests
"""

UNEXPECTED_HORIZON_ROWS_SQL = f"""
SELECT source_file, forecasting_creation_datetime_utc, end_datetime_utc, {HOURS_SQL} AS horizon_hours
FROM published_backtests
WHERE {HOURS_SQL} IS NULL OR {HOURS_SQL} < 0 OR {HOURS_SQL} > 48
"""

NULL_PROFILE_SQL = """
WITH t AS (SELECT * FROM published_backtests),
c AS (
    UNPIVOT (
        SELECT count(*) FILTER (WHERE source_file IS NULL) AS source_file,
               count(*) FILTER (WHERE forecasting_creation_datetime_utc IS NULL) AS forecasting_creation_datetime_utc,
               count(*) FILTER (WHERE start_datetime_utc IS NULL) AS start_datetime_utc,
               count(*) FILTER (WHERE end_datetime_utc IS NULL) AS end_datetime_utc,
               count(*) FILTER (WHERE capacity_mwp IS NULL) AS capacity_mwp,
               count(*) FILTER (WHERE generation_mw IS NULL) AS generation_mw,
               count(*) FILTER (WHERE generation_mw_p10 IS NULL) AS generation_mw_p10,
               count(*) FILTER (WHERE generation_mw_p90 IS NULL) AS generation_mw_p90
        FROM t
    ) ON COLUMNS(*) INTO NAME column_name VALUE missing
)
SELECT column_name, missing, 100.0 * missing / ((SELECT count(*) FROM t) * 8) AS missing_pct FROM c
"""

QUALITY_REPORT_SQL = f"""
WITH {INIT_GAPS_CTE},
g AS (SELECT source_file, count(*) AS n FROM gaps WHERE gap_mins <> 30 GROUP BY source_file),
d AS (SELECT source_file, count(*) AS n FROM (SELECT DISTINCT * FROM published_backtests) GROUP BY source_file),
b AS (
    SELECT source_file, count(*) AS rows, count(DISTINCT forecasting_creation_datetime_utc) AS init_times,
           sum((source_file IS NULL)::INT + (forecasting_creation_datetime_utc IS NULL)::INT
               + (start_datetime_utc IS NULL)::INT + (end_datetime_utc IS NULL)::INT + (capacity_mwp IS NULL)::INT
               + (generation_mw IS NULL)::INT + (generation_mw_p10 IS NULL)::INT + (generation_mw_p90 IS NULL)::INT)
           AS missing_cells,
           count(*) FILTER (WHERE {HOURS_SQL} IS NULL OR {HOURS_SQL} < 0 OR {HOURS_SQL} > 48) AS odd_horizon_rows
    FROM published_backtests GROUP BY source_file
)
SELECT b.source_file, b.rows, b.init_times, coalesce(g.n, 0) AS gaps, CAST(b.missing_cells AS BIGINT) AS missing_cells,
       b.rows - d.n AS repeated_rows, b.odd_horizon_rows
FROM b JOIN d USING (source_file) LEFT JOIN g USING (source_file)
"""

COMMON_INIT_TIMES_SQL = f"""
WITH m AS (SELECT DISTINCT forecasting_creation_datetime_utc, {MODEL_SQL} AS model FROM published_backtests)
SELECT forecasting_creation_datetime_utc FROM m GROUP BY 1
HAVING count(*) = (SELECT count(DISTINCT model) FROM m)
"""

# The two files combined when none are named: first model with two files, else the first two files.
DEFAULT_PAIR_CTE = f"""
files AS (SELECT DISTINCT source_file, {MODEL_SQL} AS model FROM published_backtests),
split_model AS (SELECT model FROM files GROUP BY model HAVING count(*) >= 2 ORDER BY model LIMIT 1),
candidates AS (
    SELECT source_file FROM files WHERE model IN (SELECT model FROM split_model)
    UNION ALL
    SELECT source_file FROM files WHERE NOT EXISTS (SELECT 1 FROM split_model)
),
pair AS (SELECT source_file, row_number() OVER (ORDER BY source_file) AS k FROM candidates),
ra AS (SELECT * FROM published_backtests WHERE source_file = (SELECT source_file FROM pair WHERE k = 1)),
rb AS (SELECT * FROM published_backtests WHERE source_file = (SELECT source_file FROM pair WHERE k = 2))"""

CONCAT_DISJOINT_SQL = f"""
WITH {DEFAULT_PAIR_CTE},
shared AS (SELECT forecasting_creation_datetime_utc FROM ra INTERSECT SELECT forecasting_creation_datetime_utc FROM rb)
SELECT * FROM (SELECT * FROM ra UNION ALL SELECT * FROM rb) WHERE NOT EXISTS (SELECT 1 FROM shared)
"""

# Runs compared as ordered lists of their distinct rows (an independent method).
MERGE_VARIANTS_SQL = f"""
WITH {DEFAULT_PAIR_CTE},
da AS (SELECT DISTINCT * EXCLUDE (source_file) FROM ra),
db AS (SELECT DISTINCT * EXCLUDE (source_file) FROM rb),
la AS (
    SELECT forecasting_creation_datetime_utc AS init,
           list(row(start_datetime_utc, end_datetime_utc, capacity_mwp, generation_mw, generation_mw_p10, generation_mw_p90)
                ORDER BY start_datetime_utc, end_datetime_utc, capacity_mwp, generation_mw, generation_mw_p10,
                         generation_mw_p90) AS run
    FROM da GROUP BY 1
),
lb AS (
    SELECT forecasting_creation_datetime_utc AS init,
           list(row(start_datetime_utc, end_datetime_utc, capacity_mwp, generation_mw, generation_mw_p10, generation_mw_p90)
                ORDER BY start_datetime_utc, end_datetime_utc, capacity_mwp, generation_mw, generation_mw_p10,
                         generation_mw_p90) AS run
    FROM db GROUP BY 1
),
identical AS (SELECT lb.init FROM lb JOIN la ON la.init = lb.init AND la.run IS NOT DISTINCT FROM lb.run)
SELECT 'a' AS variant, * FROM da
UNION ALL
SELECT 'b', * FROM db WHERE forecasting_creation_datetime_utc NOT IN (SELECT init FROM identical)
"""

RUN_TRACE_SQL = f"""
WITH f AS (SELECT min(source_file) AS source_file FROM published_backtests),
pick AS (
    SELECT min(forecasting_creation_datetime_utc) AS init FROM published_backtests
    WHERE source_file = (SELECT source_file FROM f)
)
SELECT DISTINCT end_datetime_utc, {HOURS_SQL} AS horizon_hours, generation_mw, generation_mw_p10, generation_mw_p90
FROM published_backtests
WHERE source_file = (SELECT source_file FROM f) AND forecasting_creation_datetime_utc = (SELECT init FROM pick)
"""

FILL_MISSING_RUNS_SQL = """
WITH rows AS (SELECT DISTINCT * FROM published_backtests),
runs AS (
    SELECT source_file, init, min(init) OVER (PARTITION BY source_file) AS first,
           lead(init) OVER (PARTITION BY source_file ORDER BY init) AS next
    FROM (SELECT DISTINCT source_file, forecasting_creation_datetime_utc AS init FROM rows)
),
marks AS (
    SELECT m.source_file, m.mark, max(r.init) AS init
    FROM (SELECT source_file, unnest(generate_series(min(init), max(init), INTERVAL 30 MINUTE)) AS mark FROM runs GROUP BY 1) m
    JOIN runs r ON r.source_file = m.source_file AND r.init <= m.mark
    GROUP BY ALL
)
SELECT *, CAST(NULL AS TIMESTAMPTZ) AS filled_from FROM rows
UNION ALL
SELECT r.source_file, m.mark, r.start_datetime_utc, r.end_datetime_utc, r.capacity_mwp, r.generation_mw,
       r.generation_mw_p10, r.generation_mw_p90, m.init
FROM marks m JOIN rows r ON r.source_file = m.source_file AND r.forecasting_creation_datetime_utc = m.init
WHERE m.init < m.mark AND r.end_datetime_utc >= m.mark
"""
