"""National actuals and their profiles (all from ``national_readings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.functions.measures import utilisation
from sunledger.operators import actuals as act
from sunledger.operators import profile as prof
from sunledger.session import complete_versions, use_utc
from sunledger.sources.files import write_csv
from sunledger.sources.tables import read_table


def national_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national actuals table (latest revision per period, start and end), in UTC."""
    use_utc(spark)
    return act.national_actuals(read_table(spark, data_dir, "national_readings"))


def latest_national_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest revision per national period end, keyed by ``datetime_gmt``."""
    use_utc(spark)
    return act.latest_national(read_table(spark, data_dir, "national_readings"))


def format_national_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetched national readings as the actuals table: one row per period, latest revision."""
    return national_table(spark, data_dir)


def write_national_actuals(df: DataFrame, path: str, gzip: bool = False) -> None:
    """Headed CSV of the actuals table in time order."""
    write_csv(df, path, order_by=["end_datetime_utc"], gzip=gzip, mode="overwrite")


def refresh_national_actuals(spark: SparkSession, table: str, fetch: DataFrame) -> DataFrame:
    """Merge newly fetched readings into the kept table at ``table``; returns what changed, per fetched period.

    The table holds the latest reading of each period with its ``updated_gmt``.
    Every merge writes a whole new version beside the earlier ones (one row per
    period, so a version is small), and only a finished version is read, so a
    merge that was stopped can simply be run again.
    """
    use_utc(spark)
    versions = complete_versions(spark, table)
    current = spark.read.parquet(f"{table}/version={versions[-1]}") if versions else fetch.limit(0)
    target = f"{table}/version={versions[-1] + 1 if versions else 0}"
    act.merge_readings(current, fetch, keys=["datetime_gmt"]).write.mode("overwrite").parquet(target)
    return act.reading_changes(current, fetch, spark.read.parquet(target))


def kept_national_actuals(spark: SparkSession, table: str) -> DataFrame:
    """The actuals table in its published layout, from the newest finished version at ``table``."""
    use_utc(spark)
    return act.national_actuals(spark.read.parquet(f"{table}/version={complete_versions(spark, table)[-1]}"))


def describe_national_generation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, counts and descriptive statistics of national generation and utilisation."""
    return prof.describe_generation(national_table(spark, data_dir))


def capacity_growth_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual growth rate of installed capacity between the first and last period."""
    return prof.capacity_growth(national_table(spark, data_dir))


def yearly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year: generation sum and mean, GWh, mean utilisation, peak installed capacity."""
    return prof.yearly_energy(national_table(spark, data_dir))


def yearly_energy_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of national energy and installed capacity."""
    return prof.year_on_year(
        yearly_energy(spark, data_dir),
        {
            "gen_gwh": ("gen_change_gwh", "gen_pct_change"),
            "max_installed_mwp": ("cap_change_mwp", "cap_pct_change"),
        },
    )


def monthly_generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean national generation and utilisation per calendar month."""
    return prof.monthly_profile(national_table(spark, data_dir))


def hourly_generation_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean national generation per UTC hour of the period end."""
    return prof.hourly_profile(national_table(spark, data_dir))


def daylight_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daylight hours per day."""
    return prof.daylight_hours(national_table(spark, data_dir))


def national_extreme_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst month by utilisation and the peak hour by generation."""
    return prof.extreme_periods_of(
        national_table(spark, data_dir),
        "end_datetime_utc",
        month_metric=utilisation("generation_mw", "capacity_mwp"),
        hour_metric=F.col("generation_mw"),
    )


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "format_national_actuals",
    "describe_national_generation",
    "capacity_growth_rate",
    "yearly_energy",
    "yearly_energy_change",
    "monthly_generation_profile",
    "hourly_generation_profile",
    "daylight_hours",
    "national_extreme_periods",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

# National readings reduced to the latest revision of each period end.
LATEST_NATIONAL_CTE = """
latest_national AS (
    SELECT datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn
        FROM national_readings
    )
    WHERE rn = 1
),
national AS (
    SELECT datetime_gmt - INTERVAL 30 MINUTE AS start_datetime_utc,
           datetime_gmt AS end_datetime_utc,
           generation_mw, capacity_mwp, installedcapacity_mwp,
           CASE WHEN capacity_mwp <> 0 THEN 100 * generation_mw / capacity_mwp END AS utilisation,
           (end_datetime_utc AT TIME ZONE 'UTC') AS end_utc
    FROM latest_national
)"""

NATIONAL_ACTUALS_SQL = f"""
WITH {LATEST_NATIONAL_CTE}
SELECT start_datetime_utc, end_datetime_utc, generation_mw, capacity_mwp, installedcapacity_mwp
FROM national
"""

DESCRIBE_NATIONAL_GENERATION_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
measures AS (
    SELECT 'generation_mw' AS measure, start_datetime_utc, end_datetime_utc, generation_mw AS v FROM national
    UNION ALL
    SELECT 'utilisation', start_datetime_utc, end_datetime_utc, utilisation FROM national
)
SELECT measure, min(start_datetime_utc) AS first_start, max(end_datetime_utc) AS last_end,
       count(*) AS rows, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM measures GROUP BY measure
"""

CAPACITY_GROWTH_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
s AS (
    SELECT arg_min(installedcapacity_mwp, end_datetime_utc) AS first_installed_mwp,
           arg_max(installedcapacity_mwp, end_datetime_utc) AS last_installed_mwp,
           CAST(year(max(end_utc)) - year(min(end_utc)) AS INTEGER) AS years
    FROM national
)
SELECT first_installed_mwp, last_installed_mwp, years,
       CASE WHEN years > 0 AND first_installed_mwp <> 0
            THEN pow(last_installed_mwp / first_installed_mwp, 1.0 / years) - 1 END AS growth
FROM s
"""

YEARLY_ENERGY_SQL = f"""
WITH {LATEST_NATIONAL_CTE}
SELECT CAST(year(end_utc) AS INTEGER) AS year, sum(generation_mw) AS gen_sum_mw,
       avg(generation_mw) AS gen_mean_mw, sum(generation_mw) * 0.5 / 1000 AS gen_gwh,
       avg(utilisation) AS mean_utilisation, max(installedcapacity_mwp) AS max_installed_mwp
FROM national GROUP BY 1
"""

YEARLY_ENERGY_CHANGE_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
y AS (
    SELECT CAST(year(end_utc) AS INTEGER) AS year, sum(generation_mw) * 0.5 / 1000 AS gwh,
           max(installedcapacity_mwp) AS cap
    FROM national GROUP BY 1
),
l AS (SELECT year, gwh, cap, lag(gwh) OVER (ORDER BY year) AS pg, lag(cap) OVER (ORDER BY year) AS pc FROM y)
SELECT year, gwh - pg AS gen_change_gwh, CASE WHEN pg <> 0 THEN 100 * (gwh - pg) / pg END AS gen_pct_change,
       cap - pc AS cap_change_mwp, CASE WHEN pc <> 0 THEN 100 * (cap - pc) / pc END AS cap_pct_change
FROM l
"""

MONTHLY_GENERATION_PROFILE_SQL = f"""
WITH {LATEST_NATIONAL_CTE}
SELECT CAST(month(end_utc) AS INTEGER) AS month, monthname(end_utc) AS month_name,
       avg(generation_mw) AS mean_generation_mw, avg(utilisation) AS mean_utilisation
FROM national GROUP BY 1, 2
"""

HOURLY_GENERATION_PROFILE_SQL = f"""
WITH {LATEST_NATIONAL_CTE}
SELECT CAST(hour(end_utc) AS INTEGER) AS hour, avg(generation_mw) AS mean_generation_mw
FROM national GROUP BY 1
"""

DAYLIGHT_HOURS_SQL = f"""
WITH {LATEST_NATIONAL_CTE}
SELECT CASE WHEN count(*) FILTER (WHERE generation_mw > 0) > 0
            THEN count(*) FILTER (WHERE generation_mw > 0) * 0.5 / count(DISTINCT CAST(end_utc AS DATE)) END
       AS daylight_hours
FROM national
"""

NATIONAL_EXTREME_PERIODS_SQL = f"""
WITH {LATEST_NATIONAL_CTE},
m AS (SELECT CAST(month(end_utc) AS INTEGER) AS k, avg(utilisation) AS v FROM national GROUP BY 1),
h AS (SELECT CAST(hour(end_utc) AS INTEGER) AS k, avg(generation_mw) AS v FROM national GROUP BY 1)
SELECT * FROM (SELECT 'best_month' AS kind, k AS period, v AS value FROM m WHERE v IS NOT NULL ORDER BY v DESC, k LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_month', k, v FROM m WHERE v IS NOT NULL ORDER BY v ASC, k LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'peak_hour', k, v FROM h WHERE v IS NOT NULL ORDER BY v DESC, k LIMIT 1)
"""
