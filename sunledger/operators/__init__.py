"""DataFrame -> DataFrame operators over the canonical forecast and actuals layouts.

* ``revisions`` -- latest revision per key (map-side combining aggregate).
* ``actuals``   -- national actuals table, merge of fetched readings, site x time as-of grid.
* ``runs``      -- raw cube, national series selection, time-range filter, quantile drop and pivot.
* ``blend``     -- intraday-into-day-ahead blend per run, horizon-0 refill, capacity at init, period
  bounds and the published layout.
* ``hourly``    -- hourly shards: fold year, complete runs, half-hour midpoints, MW from capacity.
* ``evaluate``  -- errors against actuals, MAE/MBE by horizon and band, shifted-run MAE, overlays.
* ``quality``   -- audits of published tables: gaps, histograms, integrity, missing values, inventory.
* ``profile``   -- national and fleet profiles, extremes, site summaries, approximate quartiles.
* ``reshape``   -- wide <-> long forecast layouts.
* ``setops``    -- disjoint append, variant merge, history splice.
"""
