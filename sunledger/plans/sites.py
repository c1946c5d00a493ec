"""The site x time actuals cube and its profiles (all from ``site_readings``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sunledger.operators import actuals as act
from sunledger.operators import profile as prof
from sunledger.operators import sites as si
from sunledger.session import use_utc
from sunledger.sources.cube import write_cube
from sunledger.sources.tables import read_table

# Grid supply points 0-317; site 0 is the national total.
DEFAULT_SITES = tuple(range(318))


def build_site_actuals_grid(spark: SparkSession, data_dir: str, sites: Sequence[int] = DEFAULT_SITES) -> DataFrame:
    """Every site aligned to the inclusive 30-minute grid over the readings' span."""
    use_utc(spark)
    return act.align_sites_to_grid(read_table(spark, data_dir, "site_readings"), sites=sites)


def write_site_actuals_grid(cube: DataFrame, path: str) -> None:
    """Store the cube partitioned by UTC date."""
    write_cube(cube, path, time_column="datetime_gmt", mode="overwrite")


def site_cube_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Span, sites, cells and the level of each measure over the cube."""
    return prof.cube_summary(build_site_actuals_grid(spark, data_dir))


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-site means and capacity factor."""
    return prof.site_summary(build_site_actuals_grid(spark, data_dir)).select(
        "gsp_id", "mean_generation_mw", "mean_capacity_mwp", "mean_installedcapacity_mwp", "capacity_factor"
    )


def active_site_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites that ever generate, out of all sites."""
    return prof.active_sites(build_site_actuals_grid(spark, data_dir))


def top_sites_by_generation(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k sites with the highest mean generation."""
    return prof.top_sites(site_summary(spark, data_dir), k)


def top_site_contribution_share(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = (10, 50, 100), exclude_sites: Sequence[int] = ()
) -> DataFrame:
    """Share of all sites' summed mean generation held by the top k sites."""
    return prof.contribution_share(site_summary(spark, data_dir), ks, exclude_sites)


def fleet_total_series(spark: SparkSession, data_dir: str, exclude_sites: Sequence[int] = ()) -> DataFrame:
    """Generation summed over all sites at each grid time."""
    return prof.fleet_total(build_site_actuals_grid(spark, data_dir), exclude_sites)


def fleet_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fleet generation and step count per UTC hour."""
    return prof.fleet_profile(fleet_total_series(spark, data_dir), "hour")


def fleet_monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fleet generation and step count per calendar month."""
    return prof.fleet_profile(fleet_total_series(spark, data_dir), "month")


def fleet_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean fleet generation and step count per year."""
    return prof.fleet_profile(fleet_total_series(spark, data_dir), "year")


def fleet_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year change of mean fleet generation."""
    return prof.year_on_year(
        fleet_yearly(spark, data_dir), {"mean_fleet_generation_mw": ("gen_change_mw", "gen_pct_change")}
    )


def fleet_extreme_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst month and the peak hour of mean fleet generation."""
    metric = F.col("fleet_generation_mw")
    return prof.extreme_periods_of(fleet_total_series(spark, data_dir), "datetime_gmt", metric, metric)


def approx_site_generation_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate generation quartiles per site (rank error 1/10,000 of n)."""
    use_utc(spark)
    return prof.approx_quartiles(read_table(spark, data_dir, "site_readings"))


def site_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site stood still or sent no readings while the country was generating."""
    use_utc(spark)
    return si.outage_spells(read_table(spark, data_dir, "site_readings"), read_table(spark, data_dir, "national_readings"))


def capacity_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each site's output level changed against the country's."""
    use_utc(spark)
    return si.level_steps(read_table(spark, data_dir, "site_readings"), read_table(spark, data_dir, "national_readings"))


# Jobs of this module that take (spark, data_dir) and return a DataFrame.
JOBS = (
    "build_site_actuals_grid",
    "site_cube_summary",
    "site_summary",
    "active_site_count",
    "top_sites_by_generation",
    "top_site_contribution_share",
    "fleet_total_series",
    "fleet_hourly_profile",
    "fleet_monthly_profile",
    "fleet_yearly",
    "fleet_yearly_change",
    "fleet_extreme_periods",
    "approx_site_generation_quartiles",
    "site_outage_spells",
    "capacity_steps",
)


# --- The same questions as DuckDB SQL over the input tables (as views), used by the tests ---

# The site x time grid, filled with an ASOF join (an independent method).
SITE_GRID_CTE = """
bounds AS (SELECT min(datetime_gmt) AS s, max(datetime_gmt) AS e FROM site_readings),
latest_sites AS (
    SELECT gsp_id, datetime_gmt, generation_mw, capacity_mwp, installedcapacity_mwp
    FROM (
        SELECT *, row_number() OVER (PARTITION BY gsp_id, datetime_gmt ORDER BY updated_gmt DESC) AS rn
        FROM site_readings WHERE gsp_id BETWEEN 0 AND 317
    )
    WHERE rn = 1
),
first_slots AS (
    SELECT gsp_id, bool_or(datetime_gmt = s) AS has_first, bool_or(datetime_gmt = s + INTERVAL 30 MINUTE) AS has_second
    FROM latest_sites, bounds GROUP BY gsp_id
),
obs AS (
    SELECT o.* FROM latest_sites o JOIN first_slots f USING (gsp_id) WHERE f.has_first OR f.has_second
    UNION ALL
    SELECT o.gsp_id, b.s, o.generation_mw, o.capacity_mwp, o.installedcapacity_mwp
    FROM latest_sites o JOIN first_slots f USING (gsp_id), bounds b
    WHERE NOT f.has_first AND f.has_second AND o.datetime_gmt = b.s + INTERVAL 30 MINUTE
),
slots AS (SELECT unnest(generate_series(s, e, INTERVAL 30 MINUTE)) AS datetime_gmt FROM bounds),
grid AS (SELECT CAST(r.range AS INTEGER) AS gsp_id, slots.datetime_gmt FROM range(318) r CROSS JOIN slots),
cube AS (
    SELECT g.gsp_id, g.datetime_gmt,
           CASE WHEN o.datetime_gmt IS NULL THEN 0.0 ELSE o.generation_mw END AS generation_mw,
           CASE WHEN o.datetime_gmt IS NULL THEN 0.0 ELSE o.capacity_mwp END AS capacity_mwp,
           CASE WHEN o.datetime_gmt IS NULL THEN 0.0 ELSE o.installedcapacity_mwp END AS installedcapacity_mwp
    FROM grid g ASOF LEFT JOIN obs o ON g.gsp_id = o.gsp_id AND g.datetime_gmt >= o.datetime_gmt
),
fleet AS (
    SELECT datetime_gmt, coalesce(sum(generation_mw), 0.0) AS fleet_generation_mw,
           (datetime_gmt AT TIME ZONE 'UTC') AS ts_utc
    FROM cube GROUP BY datetime_gmt
),
site_means AS (
    SELECT gsp_id, avg(generation_mw) AS mean_generation_mw, avg(capacity_mwp) AS mean_capacity_mwp,
           avg(installedcapacity_mwp) AS mean_installedcapacity_mwp
    FROM cube GROUP BY gsp_id
),
site_stats AS (
    SELECT *, CASE WHEN mean_capacity_mwp = 0 THEN 0.0 ELSE 100 * mean_generation_mw / mean_capacity_mwp END
              AS capacity_factor
    FROM site_means
)"""

SITE_GRID_SQL = f"WITH {SITE_GRID_CTE} SELECT * FROM cube"

SITE_CUBE_SUMMARY_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT min(datetime_gmt) AS first_time, max(datetime_gmt) AS last_time, count(DISTINCT gsp_id) AS sites,
       max(gsp_id) AS max_site_id, count(*) AS cells,
       avg(generation_mw) AS mean_generation_mw, max(generation_mw) AS max_generation_mw,
       avg(capacity_mwp) AS mean_capacity_mwp, max(capacity_mwp) AS max_capacity_mwp,
       avg(installedcapacity_mwp) AS mean_installedcapacity_mwp, max(installedcapacity_mwp) AS max_installedcapacity_mwp
FROM cube
"""

SITE_SUMMARY_SQL = f"WITH {SITE_GRID_CTE} SELECT * FROM site_stats"

ACTIVE_SITE_COUNT_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT count(*) FILTER (WHERE mx > 0) AS active_sites, count(*) AS total_sites
FROM (SELECT gsp_id, max(generation_mw) AS mx FROM cube GROUP BY gsp_id)
"""

TOP_SITES_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT CAST(row_number() OVER (ORDER BY mean_generation_mw DESC NULLS LAST, gsp_id) AS INTEGER) AS rank,
       gsp_id, mean_generation_mw, capacity_factor
FROM site_stats ORDER BY rank LIMIT 10
"""

CONTRIBUTION_SHARE_SQL = f"""
WITH {SITE_GRID_CTE},
ranked AS (
    SELECT mean_generation_mw AS m, row_number() OVER (ORDER BY mean_generation_mw DESC, gsp_id) AS r
    FROM site_stats WHERE mean_generation_mw IS NOT NULL
),
ks AS (SELECT unnest([10, 50, 100]) AS k)
SELECT CAST(k AS INTEGER) AS k,
       CASE WHEN (SELECT sum(m) FROM ranked) <> 0
            THEN 100 * (SELECT sum(m) FROM ranked WHERE r <= k) / (SELECT sum(m) FROM ranked) END AS share_pct
FROM ks
"""

FLEET_TOTAL_SQL = f"WITH {SITE_GRID_CTE} SELECT datetime_gmt, fleet_generation_mw FROM fleet"

FLEET_HOURLY_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT CAST(hour(ts_utc) AS INTEGER) AS hour, avg(fleet_generation_mw) AS mean_fleet_generation_mw, count(*) AS steps
FROM fleet GROUP BY 1
"""

FLEET_MONTHLY_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT CAST(month(ts_utc) AS INTEGER) AS month, monthname(ts_utc) AS month_name,
       avg(fleet_generation_mw) AS mean_fleet_generation_mw, count(*) AS steps
FROM fleet GROUP BY 1, 2
"""

FLEET_YEARLY_SQL = f"""
WITH {SITE_GRID_CTE}
SELECT CAST(year(ts_utc) AS INTEGER) AS year, avg(fleet_generation_mw) AS mean_fleet_generation_mw, count(*) AS steps
FROM fleet GROUP BY 1
"""

FLEET_YEARLY_CHANGE_SQL = f"""
WITH {SITE_GRID_CTE},
y AS (SELECT CAST(year(ts_utc) AS INTEGER) AS year, avg(fleet_generation_mw) AS g FROM fleet GROUP BY 1),
l AS (SELECT year, g, lag(g) OVER (ORDER BY year) AS pg FROM y)
SELECT year, g - pg AS gen_change_mw, CASE WHEN pg <> 0 THEN 100 * (g - pg) / pg END AS gen_pct_change FROM l
"""

FLEET_EXTREME_PERIODS_SQL = f"""
WITH {SITE_GRID_CTE},
m AS (SELECT CAST(month(ts_utc) AS INTEGER) AS k, avg(fleet_generation_mw) AS v FROM fleet GROUP BY 1),
h AS (SELECT CAST(hour(ts_utc) AS INTEGER) AS k, avg(fleet_generation_mw) AS v FROM fleet GROUP BY 1)
SELECT * FROM (SELECT 'best_month' AS kind, k AS period, v AS value FROM m ORDER BY v DESC, k LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'worst_month', k, v FROM m ORDER BY v ASC, k LIMIT 1)
UNION ALL
SELECT * FROM (SELECT 'peak_hour', k, v FROM h ORDER BY v DESC, k LIMIT 1)
"""

SITE_OUTAGE_SPELLS_SQL = """
WITH n AS (
    SELECT datetime_gmt AS t, generation_mw AS g, installedcapacity_mwp AS c
    FROM (SELECT *, row_number() OVER (PARTITION BY datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM national_readings)
    WHERE rn = 1
),
lit AS (SELECT t, row_number() OVER (ORDER BY t) AS i FROM n WHERE g > 0 AND g >= 0.01 * c),
s AS (
    SELECT gsp_id, datetime_gmt AS t, generation_mw AS g
    FROM (SELECT *, row_number() OVER (PARTITION BY gsp_id, datetime_gmt ORDER BY updated_gmt DESC) AS rn FROM site_readings WHERE gsp_id <> 0)
    WHERE rn = 1
),
judged AS (
    SELECT b.gsp_id, lit.t, lit.i, s.g
    FROM (SELECT gsp_id, min(t) AS lo, max(t) AS hi FROM s GROUP BY 1) b
    JOIN lit ON lit.t BETWEEN b.lo AND b.hi
    LEFT JOIN s ON s.gsp_id = b.gsp_id AND s.t = lit.t
),
down AS (SELECT *, i - row_number() OVER (PARTITION BY gsp_id ORDER BY i) AS spell FROM judged WHERE g IS NULL OR g <= 0)
SELECT gsp_id, min(t) AS first_end_utc, max(t) AS last_end_utc, count(*) AS periods, count(*) FILTER (WHERE g IS NULL) AS unread_periods
FROM down GROUP BY gsp_id, spell
"""
