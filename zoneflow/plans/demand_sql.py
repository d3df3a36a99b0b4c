"""DuckDB SQL for the planned-arrival queries."""

from __future__ import annotations

from zoneflow.plans.snapshot_sql import CLEAN_PINGS_CTE

_Z = "((h.hour - t.peak) / greatest(t.width, 0.01::DOUBLE))"

BASELINE_CTE = """
hours AS (SELECT scenario_id, unnest(range(0, 24)) AS hour FROM scenarios),
floors AS (SELECT scenario_id, max(min_rate) AS floor FROM rate_terms GROUP BY scenario_id),
cov AS (
  SELECT h.scenario_id, h.hour,
         list_reduce(list_sort(list(CASE WHEN t.peak IS NULL THEN t.height
                     ELSE greatest(0.0::DOUBLE, t.height * exp(-0.5::DOUBLE * """ + _Z + " * " + _Z + """)) END)),
                     lambda a, b: a + b) AS total
  FROM hours h JOIN rate_terms t
    ON t.scenario_id = h.scenario_id AND t.from_hour <= h.hour AND h.hour < t.to_hour
  GROUP BY h.scenario_id, h.hour),
baseline AS (
  SELECT h.scenario_id, h.hour::INT AS hour, c.total IS NOT NULL AS open,
         CASE WHEN c.total IS NULL THEN 0.0::DOUBLE ELSE greatest(f.floor, c.total) END AS rate
  FROM hours h LEFT JOIN cov c ON c.scenario_id = h.scenario_id AND c.hour = h.hour
  LEFT JOIN floors f ON f.scenario_id = h.scenario_id)"""

ARRIVAL_BASELINE_SQL = "WITH " + BASELINE_CTE + "\nSELECT * FROM baseline"

WHOLE_ARRIVALS_CTE = BASELINE_CTE + """,
minutes AS (SELECT b.scenario_id, (b.hour * 60 + k)::INT AS minute, b.rate
            FROM baseline b, range(0, 60) t(k)),
running AS (
  SELECT *, floor(sum(rate::DECIMAL(38, 18)) OVER (PARTITION BY scenario_id ORDER BY minute
                                                  ROWS UNBOUNDED PRECEDING))::BIGINT AS cumulative
  FROM minutes),
arrivals AS (
  SELECT scenario_id, minute, rate,
         (cumulative - coalesce(lag(cumulative) OVER (PARTITION BY scenario_id ORDER BY minute), 0))::INT
           AS arrivals, cumulative
  FROM running)"""

WHOLE_ARRIVALS_SQL = "WITH " + WHOLE_ARRIVALS_CTE + "\nSELECT * FROM arrivals"

DEMAND_VS_OBSERVED_SQL = "WITH " + WHOLE_ARRIVALS_CTE + "," + CLEAN_PINGS_CTE + """,
planned AS (SELECT scenario_id, minute // 60 AS hour, sum(arrivals) AS planned FROM arrivals GROUP BY ALL),
firsts AS (SELECT scenario_id, agent_id, min(minute) AS first_m FROM clean GROUP BY ALL),
observed AS (SELECT scenario_id, first_m // 60 AS hour, count(*) AS observed FROM firsts GROUP BY ALL)
SELECT h.scenario_id, h.hour::INT AS hour, coalesce(p.planned, 0)::BIGINT AS planned,
       coalesce(o.observed, 0)::BIGINT AS observed,
       CASE WHEN coalesce(p.planned, 0) > 0 THEN coalesce(o.observed, 0)::DOUBLE / p.planned END AS ratio
FROM hours h
LEFT JOIN planned p ON p.scenario_id = h.scenario_id AND p.hour = h.hour
LEFT JOIN observed o ON o.scenario_id = h.scenario_id AND o.hour = h.hour"""
