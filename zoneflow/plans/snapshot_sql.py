"""DuckDB SQL for the snapshot-dialect queries.

Each constant states, independently of the Spark code, what one query
returns.  Input tables are views named after the tables (``pings``,
``zones``, ``scenarios``, ``zone_dwell``).  The tests run both and compare.
Rounding half to even is written ``round_even(x * 10^d, 0) / 10^d`` so that
it matches ``rint(x * 10^d) / 10^d`` on the Spark side bit for bit.
"""

from __future__ import annotations


def _r(expr: str, places: int) -> str:
    scale = f"{10 ** places}.0::DOUBLE"
    return f"(round_even(({expr}) * {scale}, 0) / {scale})"


# Clean pings: validated, one row per (scenario, agent, minute), latest ts wins.
CLEAN_PINGS_CTE = """
known AS (SELECT DISTINCT scenario_id FROM scenarios),
flagged AS (
  SELECT p.*,
         (p.scenario_id IS NULL OR p.agent_id IS NULL OR p.minute IS NULL OR p.x IS NULL
          OR p.y IS NULL OR p.ts IS NULL OR p.minute < 0 OR p.minute > 1439
          OR NOT isfinite(p.x) OR NOT isfinite(p.y) OR k.scenario_id IS NULL) AS bad
  FROM pings p LEFT JOIN known k ON p.scenario_id = k.scenario_id),
clean AS (
  SELECT scenario_id, agent_id, minute, x, y, vx, vy, speed, desired_speed, ts, arrived_at
  FROM (SELECT *, row_number() OVER (PARTITION BY scenario_id, agent_id, minute
                                     ORDER BY ts DESC, arrived_at DESC, x, y, vx DESC NULLS LAST,
                                              vy DESC NULLS LAST, speed DESC NULLS LAST,
                                              desired_speed DESC NULLS LAST) AS rn
        FROM flagged WHERE NOT bad)
  WHERE rn = 1)"""

# Zone geometry: bounds, unrounded shoelace area, and the edge list.
ZONE_GEOMETRY_CTE = """
zg AS (
  SELECT venue_id, zone_order, zone_name, zone_type, capacity, num_exits, neighbors, polygon,
         list_min(list_transform(polygon, lambda p: p.x)) AS min_x,
         list_max(list_transform(polygon, lambda p: p.x)) AS max_x,
         list_min(list_transform(polygon, lambda p: p.y)) AS min_y,
         list_max(list_transform(polygon, lambda p: p.y)) AS max_y,
         abs(list_reduce(list_transform(range(1, len(polygon) + 1), lambda i:
               polygon[i].x * polygon[(i % len(polygon)) + 1].y
               - polygon[(i % len(polygon)) + 1].x * polygon[i].y), lambda a, b: a + b)) / 2.0 AS area
  FROM zones),
ze AS (
  SELECT venue_id, zone_name, polygon[i].x AS ax, polygon[i].y AS ay,
         polygon[(i % n) + 1].x AS bx, polygon[(i % n) + 1].y AS by
  FROM (SELECT venue_id, zone_name, polygon, len(polygon) AS n,
               unnest(range(1, len(polygon) + 1)) AS i FROM zones))"""


def _containment(points: str, tick_filter: str) -> str:
    """Rows of ``points`` (with venue_id, x, y) paired with every zone that
    strictly contains them: even-odd crossings, and on no edge."""
    return f"""
cand AS (
  SELECT pt.*, z.zone_name, z.zone_order
  FROM {points} pt JOIN zg z
    ON z.venue_id = pt.venue_id AND pt.x > z.min_x AND pt.x < z.max_x
   AND pt.y > z.min_y AND pt.y < z.max_y
  {tick_filter}),
hits AS (
  SELECT c.scenario_id, c.agent_id, c.minute, c.zone_name, c.zone_order
  FROM cand c JOIN ze e ON e.venue_id = c.venue_id AND e.zone_name = c.zone_name
  GROUP BY c.scenario_id, c.agent_id, c.minute, c.zone_name, c.zone_order
  HAVING sum(CASE WHEN (e.ay > c.y) <> (e.by > c.y)
                   AND c.x < (e.bx - e.ax) * (c.y - e.ay) / (e.by - e.ay) + e.ax
                  THEN 1 ELSE 0 END) % 2 = 1
     AND NOT bool_or((e.bx - e.ax) * (c.y - e.ay) - (e.by - e.ay) * (c.x - e.ax) = 0
                     AND c.x BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx)
                     AND c.y BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by)))"""


MEMBERSHIP_CTE = CLEAN_PINGS_CTE + "," + ZONE_GEOMETRY_CTE + """,
pts AS (SELECT c.*, s.venue_id FROM clean c JOIN scenarios s ON c.scenario_id = s.scenario_id),""" + \
    _containment("pts", "WHERE pt.minute BETWEEN 1 AND 1439") + """,
members AS (
  SELECT h.scenario_id, h.zone_name, h.zone_order, h.minute, h.minute // 60 AS hour, h.agent_id,
         coalesce(sqrt(c.vx * c.vx + c.vy * c.vy), c.speed, c.desired_speed * 0.65::DOUBLE) AS spd
  FROM hits h JOIN clean c
    ON c.scenario_id = h.scenario_id AND c.agent_id = h.agent_id AND c.minute = h.minute)"""

# One row per scenario and venue zone with every attribute the features use.
FRAME_CTE = """
frame AS (
  SELECT s.*, z.zone_name, z.zone_order, z.zone_type, z.capacity, z.num_exits, z.area,
         """ + _r("z.area", 2) + """ AS area_sqm, d.dwell_min
  FROM scenarios s JOIN zg z ON z.venue_id = s.venue_id
  LEFT JOIN zone_dwell d ON d.scenario_id = s.scenario_id AND d.zone_name = z.zone_name)"""

_SPEED_FACTOR = """CASE WHEN venue_type = 'mall' AND hour >= coalesce(closing_hour, 22) - 1
   THEN 1.0::DOUBLE + 0.3::DOUBLE * (hour - (coalesce(closing_hour, 22) - 1)) ELSE 1.0::DOUBLE END"""

_FLAG = """CASE WHEN exit_blocked_h IS NOT NULL AND exit_blocked_h <= hour
   AND coalesce(list_contains(exit_blocked_z, zone_name), false) THEN 1 ELSE 0 END"""

MINUTES_CTE = MEMBERSHIP_CTE + "," + FRAME_CTE + """,
seq AS (
  SELECT *, lag(minute) OVER w AS prev_m, lead(minute) OVER w AS next_m
  FROM members WINDOW w AS (PARTITION BY scenario_id, zone_name, agent_id ORDER BY minute)),
act AS (
  SELECT scenario_id, zone_name, minute, count(*) AS cnt, sum(spd) AS spd_sum, count(spd) AS spd_n,
         count_if(prev_m IS NULL OR prev_m <> minute - 1) AS fin
  FROM seq GROUP BY scenario_id, zone_name, minute),
outs AS (
  SELECT scenario_id, zone_name, minute + 1 AS minute, count(*) AS fout
  FROM seq WHERE (next_m IS NULL OR next_m <> minute + 1) AND minute < 1439
  GROUP BY scenario_id, zone_name, minute + 1),
grid AS (SELECT f.*, unnest(range(1, 1440)) AS minute FROM frame f),
dense AS (
  SELECT g.*, g.minute // 60 AS hour, coalesce(a.cnt, 0) AS cnt, coalesce(a.fin, 0) AS fin,
         coalesce(o.fout, 0) AS fout,
         CASE WHEN coalesce(a.spd_n, 0) > 0 THEN a.spd_sum / a.spd_n ELSE 0.0::DOUBLE END AS mean_spd
  FROM grid g
  LEFT JOIN act a ON a.scenario_id = g.scenario_id AND a.zone_name = g.zone_name AND a.minute = g.minute
  LEFT JOIN outs o ON o.scenario_id = g.scenario_id AND o.zone_name = g.zone_name AND o.minute = g.minute),
minutes AS (
  SELECT scenario_id, zone_name, zone_order, minute, hour, cnt::BIGINT AS count,
         """ + _r("cnt / area", 5) + """ AS density,
         """ + _r("least(cnt / capacity, 2.0::DOUBLE)", 4) + """ AS occupancy_ratio,
         """ + _r("least(mean_spd * " + _SPEED_FACTOR + ", 2.0::DOUBLE)", 4) + """ AS avg_speed,
         fin::BIGINT AS flow_in, fout::BIGINT AS flow_out, (fin - fout)::BIGINT AS flow_imbalance,
         """ + _r("fin::DOUBLE / (fout::DOUBLE + 1e-6::DOUBLE)", 4) + """ AS flow_ratio,
         coalesce(dwell_min, 1.0::DOUBLE) AS avg_dwelltime,
         """ + _r("cnt / area * greatest(abs(fin - fout)::DOUBLE, 0.1::DOUBLE)", 5) + """ AS pressure_score,
         (""" + _FLAG + """)::INT AS exit_blocked_flag,
         greatest(1, num_exits - (""" + _FLAG + """))::INT AS exits_open_count,
         (CASE WHEN ev_start IS NULL OR ev_start = -1 THEN -1 ELSE ev_start - hour END)::INT
           AS time_to_event_start,
         (CASE WHEN ev_end IS NULL OR ev_end = -1 THEN -1 ELSE ev_end - hour END)::INT
           AS time_to_event_end
  FROM dense)"""

CLEAN_PINGS_SQL = "WITH " + CLEAN_PINGS_CTE + "\nSELECT * FROM clean"

ZONE_MEMBERSHIP_SQL = "WITH " + MEMBERSHIP_CTE + """
SELECT scenario_id, zone_name, zone_order::INT AS zone_order, minute::INT AS minute,
       hour::INT AS hour, agent_id FROM members"""

PING_ZONE_TAGGING_SQL = "WITH " + CLEAN_PINGS_CTE + "," + ZONE_GEOMETRY_CTE + """,
pts AS (SELECT c.*, s.venue_id FROM clean c JOIN scenarios s ON c.scenario_id = s.scenario_id),""" + \
    _containment("pts", "") + """,
first_hit AS (
  SELECT scenario_id, agent_id, minute, arg_min(zone_name, zone_order) AS zone_name,
         min(zone_order) AS zone_order
  FROM hits GROUP BY scenario_id, agent_id, minute)
SELECT c.scenario_id, c.agent_id, c.minute, coalesce(f.zone_name, 'Outside') AS zone_name,
       f.zone_order::INT AS zone_order, f.zone_name IS NOT NULL AS inside
FROM clean c LEFT JOIN first_hit f
  ON f.scenario_id = c.scenario_id AND f.agent_id = c.agent_id AND f.minute = c.minute"""

ZONE_CATALOG_SQL = "WITH " + ZONE_GEOMETRY_CTE + """,
listed AS (SELECT DISTINCT venue_id, zone_name, unnest(neighbors) AS neighbor FROM zones),
counted AS (
  SELECT l.venue_id, l.zone_name,
         count(*) FILTER (WHERE z.zone_name IS NOT NULL AND l.neighbor <> l.zone_name) AS n_known,
         count(*) FILTER (WHERE z.zone_name IS NULL) AS n_unknown
  FROM listed l LEFT JOIN zones z ON z.venue_id = l.venue_id AND z.zone_name = l.neighbor
  GROUP BY l.venue_id, l.zone_name)
SELECT g.venue_id, g.zone_order::INT AS zone_order, g.zone_name, g.zone_type,
       """ + _r("g.area", 2) + """ AS area_sqm, g.min_x, g.min_y, g.max_x, g.max_y,
       g.capacity::INT AS capacity, g.num_exits::INT AS num_exits,
       coalesce(c.n_known, 0)::INT AS n_neighbors, coalesce(c.n_unknown, 0)::INT AS unknown_neighbors
FROM zg g LEFT JOIN counted c ON c.venue_id = g.venue_id AND c.zone_name = g.zone_name"""

MINUTE_SNAPSHOT_SQL = "WITH " + MINUTES_CTE + """
SELECT scenario_id, zone_name, minute::INT AS minute, hour::INT AS hour, count, density,
       occupancy_ratio, avg_speed, flow_in, flow_out, flow_imbalance, flow_ratio, avg_dwelltime,
       pressure_score, exit_blocked_flag, exits_open_count, time_to_event_start, time_to_event_end
FROM minutes"""

# Hourly roll-up of the dense minute table (means divide by the hour's ticks).
FEATURES_CTE = MINUTES_CTE + """,
hourly AS (
  SELECT scenario_id, zone_name, hour, count(*) AS n_ticks, sum(count) AS sum_count,
         max(density) AS max_density, sum(round_even(density * 100000.0::DOUBLE, 0)::BIGINT) AS sum_d5,
         sum(round_even(avg_speed * 10000.0::DOUBLE, 0)::BIGINT) AS sum_s4,
         max(occupancy_ratio) AS max_occ, sum(flow_in) AS flow_in, sum(flow_out) AS flow_out,
         max(pressure_score) AS max_pressure
  FROM minutes GROUP BY scenario_id, zone_name, hour),
edges AS (
  SELECT DISTINCT l.venue_id, l.zone_name, l.neighbor
  FROM (SELECT venue_id, zone_name, unnest(neighbors) AS neighbor FROM zones) l
  JOIN zones z ON z.venue_id = l.venue_id AND z.zone_name = l.neighbor
  WHERE l.neighbor <> l.zone_name),
hv AS (SELECT h.*, s.venue_id FROM hourly h JOIN scenarios s ON s.scenario_id = h.scenario_id),
nb AS (
  SELECT hv.scenario_id, e.zone_name, hv.hour, sum(hv.sum_d5) AS nb_d5, count(*) AS nb_n,
         sum(hv.flow_in) AS nb_flow_in
  FROM hv JOIN edges e ON e.venue_id = hv.venue_id AND e.neighbor = hv.zone_name
  GROUP BY hv.scenario_id, e.zone_name, hv.hour),
base AS (
  SELECT f.*, h.hour, h.n_ticks, h.sum_count, h.sum_count / h.n_ticks AS count_mean,
         h.max_density AS density_max, h.sum_s4, h.max_occ, h.flow_in, h.flow_out, h.max_pressure,
         nb.nb_d5, nb.nb_n, nb.nb_flow_in
  FROM frame f JOIN hourly h ON h.scenario_id = f.scenario_id AND h.zone_name = f.zone_name
  LEFT JOIN nb ON nb.scenario_id = h.scenario_id AND nb.zone_name = h.zone_name AND nb.hour = h.hour),
lagged AS (
  SELECT *, lag(count_mean, 1, 0.0::DOUBLE) OVER w AS prev_count,
         lag(density_max, 1, 0.0::DOUBLE) OVER w AS prev_density,
         lag(flow_in, 1, 0) OVER w AS prev_flow_in,
         sum(sum_count) OVER w3 AS roll_sum, sum(n_ticks) OVER w3 AS roll_n
  FROM base
  WINDOW w AS (PARTITION BY scenario_id, zone_name ORDER BY hour),
         w3 AS (PARTITION BY scenario_id, zone_name ORDER BY hour
                RANGE BETWEEN 3 PRECEDING AND 1 PRECEDING)),
features AS (
  SELECT zone_name, venue_type, """ + _r("count_mean", 2) + """ AS count,
         """ + _r("density_max", 5) + """ AS density,
         """ + _r("max_occ", 4) + """ AS occupancy_ratio,
         """ + _r("sum_s4 / (n_ticks * 10000.0::DOUBLE)", 4) + """ AS avg_speed,
         flow_in::BIGINT AS flow_in, """ + _r("coalesce(dwell_min, 1.0::DOUBLE)", 2) + """ AS avg_dwelltime,
         flow_out::BIGINT AS flow_out, (flow_in - flow_out)::BIGINT AS flow_imbalance,
         """ + _r("flow_in::DOUBLE / (flow_out::DOUBLE + 1e-6::DOUBLE)", 4) + """ AS flow_ratio,
         """ + _r("prev_count", 2) + """ AS count_t_1, """ + _r("prev_density", 5) + """ AS density_t_1,
         prev_flow_in::BIGINT AS flow_in_t_1, """ + _r("count_mean - prev_count", 2) + """ AS count_trend,
         """ + _r("""CASE WHEN density_change_clip IS NULL THEN density_max - prev_density
                  ELSE least(greatest(density_max - prev_density, -density_change_clip),
                             density_change_clip) END""", 5) + """ AS density_change_rate,
         """ + _r("coalesce(roll_sum / roll_n, count_mean)", 2) + """ AS rolling_count_3h,
         """ + _r("CASE WHEN nb_n > 0 THEN nb_d5 / (nb_n * n_ticks * 100000.0::DOUBLE) ELSE 0.0::DOUBLE END",
                  5) + """ AS neighbor_density_avg,
         """ + _r("coalesce(nb_flow_in, 0)::DOUBLE", 2) + """ AS neighbor_flow_in,
         event_type, event_scale::INT AS event_scale,
         (CASE WHEN ev_start IS NULL OR ev_start = -1 THEN -1 ELSE ev_start - hour END)::INT
           AS time_to_event_start,
         (CASE WHEN ev_end IS NULL OR ev_end = -1 THEN -1 ELSE ev_end - hour END)::INT AS time_to_event_end,
         hour::INT AS hour_of_day, 1 AS day_of_week, is_holiday::INT AS is_weekend,
         """ + _r("max_pressure", 5) + """ AS pressure_score,
         (""" + _FLAG + """)::INT AS exit_blocked_flag,
         greatest(1, num_exits - (""" + _FLAG + """))::INT AS exits_open_count,
         capacity::INT AS zone_capacity, area_sqm AS zone_area_sqm, num_exits::INT AS num_exits,
         weather, temperature_c, scenario_id, name AS scenario_name, model AS model_used,
         cat AS category,
         (CASE WHEN """ + _r("max_occ", 4) + """ < 0.4::DOUBLE THEN 0
               WHEN """ + _r("max_occ", 4) + """ < 0.75::DOUBLE THEN 1 ELSE 2 END)::INT AS label
  FROM lagged)"""

LABELLED_FEATURES_SQL = "WITH " + FEATURES_CTE + "\nSELECT * FROM features"

LABEL_DISTRIBUTION_SQL = "WITH " + FEATURES_CTE + """
SELECT label, CASE label WHEN 0 THEN 'Normal' WHEN 1 THEN 'Congested' ELSE 'Surge' END AS label_name,
       count(*) AS rows,
       """ + _r("100.0::DOUBLE * count(*) / sum(count(*)) OVER ()", 1) + """ AS pct
FROM features GROUP BY label"""

LABEL_BREAKDOWN_SQL = "WITH " + FEATURES_CTE + """
SELECT s.scenario_id,
       count(*) FILTER (WHERE f.label = 0) AS normal,
       count(*) FILTER (WHERE f.label = 1) AS congested,
       count(*) FILTER (WHERE f.label = 2) AS surge
FROM scenarios s LEFT JOIN features f ON f.scenario_id = s.scenario_id
GROUP BY s.scenario_id"""

GRID_COMPLETENESS_SQL = "WITH " + FEATURES_CTE + """,
a AS (SELECT count(*) AS actual_rows,
             count(DISTINCT (scenario_id, zone_name, hour_of_day)) AS distinct_keys FROM features),
e AS (SELECT coalesce(sum(24 * (SELECT count(*) FROM zones z WHERE z.venue_id = s.venue_id)), 0)::BIGINT
             AS expected_rows FROM scenarios s)
SELECT actual_rows, expected_rows, distinct_keys,
       actual_rows = expected_rows AND distinct_keys = actual_rows AS complete
FROM a, e"""

POPULATION_PARTS = """
ticks AS (SELECT scenario_id, unnest(range(1, 1440)) AS minute FROM scenarios),
pop AS (SELECT scenario_id, minute, count(DISTINCT agent_id) AS population FROM clean
        WHERE minute BETWEEN 1 AND 1439 GROUP BY scenario_id, minute),
ins AS (SELECT scenario_id, minute, count(DISTINCT agent_id) AS in_zones, count(*) AS zone_sum
        FROM members GROUP BY scenario_id, minute),
population AS (
  SELECT t.scenario_id, t.minute::INT AS minute, coalesce(p.population, 0)::BIGINT AS population,
         coalesce(i.in_zones, 0)::BIGINT AS in_zones, coalesce(i.zone_sum, 0)::BIGINT AS zone_sum
  FROM ticks t
  LEFT JOIN pop p ON p.scenario_id = t.scenario_id AND p.minute = t.minute
  LEFT JOIN ins i ON i.scenario_id = t.scenario_id AND i.minute = t.minute)"""

VENUE_POPULATION_CTE = MEMBERSHIP_CTE + "," + POPULATION_PARTS

VENUE_POPULATION_SQL = "WITH " + VENUE_POPULATION_CTE + "\nSELECT * FROM population"

ENTRY_SATURATION_SQL = "WITH " + VENUE_POPULATION_CTE + """,
gates AS (SELECT scenario_id, minute, count(*) AS gate_count FROM members
          WHERE zone_order IN (0, 1) GROUP BY scenario_id, minute),
gcap AS (SELECT venue_id, sum(capacity) AS gate_capacity FROM zones WHERE zone_order IN (0, 1)
         GROUP BY venue_id),
x AS (
  SELECT p.scenario_id, p.minute, coalesce(g.gate_count, 0)::BIGINT AS gate_count,
         coalesce(c.gate_capacity, 0)::BIGINT AS gate_capacity, p.population,
         CASE WHEN s.venue_type = 'stadium' THEN 2000 ELSE 1400 END AS lim,
         CASE WHEN s.venue_type = 'stadium' THEN 25 ELSE 20 END AS batch
  FROM population p JOIN scenarios s ON s.scenario_id = p.scenario_id
  LEFT JOIN gates g ON g.scenario_id = p.scenario_id AND g.minute = p.minute
  LEFT JOIN gcap c ON c.venue_id = s.venue_id)
SELECT scenario_id, minute, gate_count, gate_capacity, population,
       (gate_count >= 0.85::DOUBLE * gate_capacity OR population >= lim) AS paused,
       (CASE WHEN gate_count >= 0.85::DOUBLE * gate_capacity OR population >= lim THEN 0
             ELSE least(lim - population, batch) END)::INT AS headroom
FROM x"""

BUSIEST_ZONES_SQL = "WITH " + MINUTES_CTE + """,
ranked AS (
  SELECT scenario_id, minute, zone_name, count,
         row_number() OVER (PARTITION BY scenario_id, minute ORDER BY count DESC, zone_order) AS rank
  FROM minutes WHERE minute % 60 = 0 AND minute BETWEEN 60 AND 1380),
top AS (SELECT * FROM ranked WHERE rank <= 3)
SELECT scenario_id, minute::INT AS minute, rank::INT AS rank, zone_name, count,
       string_agg(zone_name || '=' || count::VARCHAR, ', ' ORDER BY rank)
         OVER (PARTITION BY scenario_id, minute) AS top_list
FROM top"""

DAILY_ZONE_PEAKS_SQL = "WITH " + MINUTES_CTE + """,
agg AS (
  SELECT m.scenario_id, m.zone_name, max(m.count) AS peak_count,
         min(m.minute) FILTER (WHERE m.count = (SELECT max(count) FROM minutes m2
                                               WHERE m2.scenario_id = m.scenario_id
                                                 AND m2.zone_name = m.zone_name)) AS first_peak,
         max(m.occupancy_ratio) AS peak_occupancy,
         count(*) FILTER (WHERE m.count > f.capacity) AS over_capacity_minutes
  FROM minutes m JOIN frame f ON f.scenario_id = m.scenario_id AND f.zone_name = m.zone_name
  GROUP BY m.scenario_id, m.zone_name)
SELECT scenario_id, zone_name, peak_count::BIGINT AS peak_count,
       (CASE WHEN peak_count > 0 THEN first_peak END)::INT AS peak_minute, peak_occupancy,
       over_capacity_minutes::BIGINT AS over_capacity_minutes
FROM agg"""

SAMPLED_ZONE_SPEED_SQL = "WITH " + MEMBERSHIP_CTE + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY scenario_id, zone_name, minute ORDER BY agent_id) AS rn
           FROM members),
agg AS (SELECT scenario_id, zone_name, minute, hour, count(*) AS sampled, sum(spd) AS s, count(spd) AS n
        FROM ranked WHERE rn <= 40 GROUP BY scenario_id, zone_name, minute, hour)
SELECT a.scenario_id, a.zone_name, a.minute::INT AS minute, a.sampled::INT AS sampled,
       """ + _r("least((CASE WHEN a.n > 0 THEN a.s / a.n ELSE 0.0::DOUBLE END) * "
                + _SPEED_FACTOR.replace("venue_type", "sc.venue_type").replace("closing_hour", "sc.closing_hour")
                .replace("hour >=", "a.hour >=").replace("(hour -", "(a.hour -")
                + ", 2.0::DOUBLE)", 4) + """ AS avg_speed
FROM agg a JOIN scenarios sc ON sc.scenario_id = a.scenario_id"""

DWELL_RUNS_CTE = MEMBERSHIP_CTE + """,
runs AS (
  SELECT scenario_id, zone_name, agent_id, min(minute)::INT AS start_minute,
         max(minute)::INT AS end_minute, count(*)::INT AS ticks
  FROM (SELECT *, minute - row_number() OVER (PARTITION BY scenario_id, zone_name, agent_id
                                               ORDER BY minute) AS grp FROM members)
  GROUP BY scenario_id, zone_name, agent_id, grp)"""

DWELL_RUNS_SQL = "WITH " + DWELL_RUNS_CTE + "\nSELECT * FROM runs"

OVERSTAYS_CTE = DWELL_RUNS_CTE + """,
overstays AS (
  SELECT r.scenario_id, r.zone_name, r.agent_id, r.start_minute,
         (r.start_minute + greatest(1, ceil(coalesce(d.dwell_min, 2.0::DOUBLE)))::INT - 1)::INT
           AS overstay_minute,
         coalesce(d.dwell_min, 2.0::DOUBLE) AS threshold, r.ticks
  FROM runs r LEFT JOIN zone_dwell d ON d.scenario_id = r.scenario_id AND d.zone_name = r.zone_name
  WHERE r.ticks >= greatest(1, ceil(coalesce(d.dwell_min, 2.0::DOUBLE))))"""

DWELL_OVERSTAYS_SQL = "WITH " + OVERSTAYS_CTE + """
SELECT scenario_id, zone_name, agent_id, start_minute, overstay_minute, threshold FROM overstays"""

OVERSTAY_HOTSPOTS_SQL = "WITH " + OVERSTAYS_CTE + "," + FRAME_CTE + """,
grid AS (SELECT scenario_id, zone_name, unnest(range(0, 24)) AS hour FROM frame),
o AS (SELECT scenario_id, zone_name, overstay_minute // 60 AS hour, count(*) AS overstays
      FROM overstays GROUP BY ALL),
p AS (SELECT scenario_id, zone_name, hour, count(DISTINCT agent_id) AS present FROM members GROUP BY ALL)
SELECT g.scenario_id, g.zone_name, g.hour::INT AS hour, coalesce(o.overstays, 0)::BIGINT AS overstays,
       coalesce(p.present, 0)::BIGINT AS present,
       CASE WHEN coalesce(p.present, 0) > 0 THEN coalesce(o.overstays, 0)::DOUBLE / p.present END AS rate
FROM grid g
LEFT JOIN o ON o.scenario_id = g.scenario_id AND o.zone_name = g.zone_name AND o.hour = g.hour
LEFT JOIN p ON p.scenario_id = g.scenario_id AND p.zone_name = g.zone_name AND p.hour = g.hour"""

ZONE_TRANSITIONS_SQL = "WITH " + MEMBERSHIP_CTE + """,
moves AS (
  SELECT a.scenario_id, b.minute, a.zone_name AS from_zone, b.zone_name AS to_zone
  FROM members a JOIN members b
    ON a.scenario_id = b.scenario_id AND a.agent_id = b.agent_id AND b.minute = a.minute + 1
  WHERE b.minute BETWEEN 2 AND 1439
    AND NOT EXISTS (SELECT 1 FROM members c WHERE c.scenario_id = a.scenario_id
                    AND c.agent_id = a.agent_id AND c.zone_name = a.zone_name AND c.minute = b.minute)
    AND NOT EXISTS (SELECT 1 FROM members c WHERE c.scenario_id = b.scenario_id
                    AND c.agent_id = b.agent_id AND c.zone_name = b.zone_name AND c.minute = a.minute))
SELECT m.scenario_id, (m.minute // 60)::INT AS hour, m.from_zone, m.to_zone, count(*) AS moves,
       coalesce(bool_or(list_contains(z.neighbors, m.to_zone)), false) AS adjacent
FROM moves m JOIN scenarios s ON s.scenario_id = m.scenario_id
LEFT JOIN zones z ON z.venue_id = s.venue_id AND z.zone_name = m.from_zone
GROUP BY m.scenario_id, m.minute // 60, m.from_zone, m.to_zone"""

PING_QUALITY_REPORT_SQL = "WITH " + CLEAN_PINGS_CTE + "," + ZONE_GEOMETRY_CTE + """,
pts AS (SELECT c.*, s.venue_id FROM clean c JOIN scenarios s ON c.scenario_id = s.scenario_id),""" + \
    _containment("pts", "") + """,
inside AS (SELECT DISTINCT scenario_id, agent_id, minute FROM hits),
cstats AS (
  SELECT c.scenario_id, count(*) FILTER (WHERE i.agent_id IS NULL) AS outside_rows,
         count(*) FILTER (WHERE (c.vx IS NULL OR c.vy IS NULL) AND c.speed IS NULL
                          AND c.desired_speed IS NULL) AS speedless_rows
  FROM clean c LEFT JOIN inside i
    ON i.scenario_id = c.scenario_id AND i.agent_id = c.agent_id AND i.minute = c.minute
  GROUP BY c.scenario_id),
good AS (SELECT DISTINCT scenario_id, agent_id, minute, x, y, vx, vy, speed, desired_speed, ts, arrived_at
         FROM flagged WHERE NOT bad),
extra AS (SELECT scenario_id, count(*) - count(DISTINCT (agent_id, minute)) AS same_minute_extra
          FROM good GROUP BY scenario_id),
raw AS (
  SELECT scenario_id, count(*) AS rows,
         count(*) FILTER (WHERE bad) AS bad_rows,
         count(*) FILTER (WHERE epoch_us(arrived_at) - epoch_us(ts) > 300000000) AS late_rows,
         count(DISTINCT agent_id) AS agents
  FROM flagged GROUP BY scenario_id),
dist AS (SELECT scenario_id, count(*) AS n_distinct
         FROM (SELECT DISTINCT scenario_id, agent_id, minute, x, y, vx, vy, speed, desired_speed, ts,
                      arrived_at FROM pings) GROUP BY scenario_id)
SELECT r.scenario_id, r.rows::BIGINT AS rows, (r.rows - d.n_distinct)::BIGINT AS exact_repeats,
       r.bad_rows::BIGINT AS bad_rows, coalesce(e.same_minute_extra, 0)::BIGINT AS same_minute_extra,
       r.late_rows::BIGINT AS late_rows, r.agents::BIGINT AS agents,
       coalesce(c.outside_rows, 0)::BIGINT AS outside_rows,
       coalesce(c.speedless_rows, 0)::BIGINT AS speedless_rows
FROM raw r
JOIN dist d ON d.scenario_id IS NOT DISTINCT FROM r.scenario_id
LEFT JOIN extra e ON e.scenario_id IS NOT DISTINCT FROM r.scenario_id
LEFT JOIN cstats c ON c.scenario_id IS NOT DISTINCT FROM r.scenario_id"""

BLOCKED_EXIT_IMPACT_SQL = "WITH " + MINUTES_CTE + """,
targets AS (
  SELECT DISTINCT s.scenario_id, s.venue_id, s.exit_blocked_h AS blocked_from, b.zone_name
  FROM scenarios s, unnest(s.exit_blocked_z) AS b(zone_name)
  WHERE s.exit_blocked_h IS NOT NULL),
known_targets AS (SELECT t.* FROM targets t JOIN zones z ON z.venue_id = t.venue_id AND z.zone_name = t.zone_name)
SELECT k.scenario_id, k.zone_name, k.blocked_from::INT AS blocked_from,
       avg(m.count) FILTER (WHERE m.hour < k.blocked_from) AS mean_count_before,
       avg(m.count) FILTER (WHERE m.hour >= k.blocked_from) AS mean_count_after,
       coalesce(sum(m.flow_out) FILTER (WHERE m.hour < k.blocked_from), 0)::BIGINT AS flow_out_before,
       coalesce(sum(m.flow_out) FILTER (WHERE m.hour >= k.blocked_from), 0)::BIGINT AS flow_out_after
FROM known_targets k JOIN minutes m ON m.scenario_id = k.scenario_id AND m.zone_name = k.zone_name
GROUP BY k.scenario_id, k.zone_name, k.blocked_from"""

EVENT_UPLIFT_SQL = "WITH " + FEATURES_CTE + """,
x AS (
  SELECT f.scenario_id, f.zone_name, f.count,
         f.hour_of_day >= s.ev_start AND f.hour_of_day < s.ev_end AS in_event
  FROM features f JOIN scenarios s ON s.scenario_id = f.scenario_id
  WHERE s.event_type <> 'none' AND s.ev_start <> -1),
agg AS (
  SELECT scenario_id, zone_name, count(*) FILTER (WHERE in_event)::INT AS event_hours,
         sum(round_even(count * 100.0::DOUBLE, 0)::BIGINT) FILTER (WHERE in_event)
           / (count(*) FILTER (WHERE in_event) * 100.0::DOUBLE) AS event_mean,
         CASE WHEN count(*) FILTER (WHERE NOT in_event) > 0 THEN
           sum(round_even(count * 100.0::DOUBLE, 0)::BIGINT) FILTER (WHERE NOT in_event)
           / (count(*) FILTER (WHERE NOT in_event) * 100.0::DOUBLE) END AS other_mean
  FROM x GROUP BY scenario_id, zone_name)
SELECT scenario_id, zone_name, event_hours, event_mean, other_mean,
       CASE WHEN other_mean <> 0 THEN event_mean / other_mean END AS uplift
FROM agg WHERE event_hours > 0"""

TOP_PRESSURE_HOURS_SQL = "WITH " + FEATURES_CTE + """,
r AS (
  SELECT s.venue_id, f.scenario_id, f.zone_name, f.hour_of_day, f.pressure_score,
         row_number() OVER (PARTITION BY s.venue_id ORDER BY f.pressure_score DESC, f.scenario_id,
                            f.zone_name, f.hour_of_day) AS rank
  FROM features f JOIN scenarios s ON s.scenario_id = f.scenario_id)
SELECT venue_id, rank::INT AS rank, scenario_id, zone_name, hour_of_day, pressure_score
FROM r WHERE rank <= 10"""

CONGESTION_EPISODES_SQL = "WITH " + FEATURES_CTE + """,
hot AS (SELECT *, hour_of_day - row_number() OVER (PARTITION BY scenario_id, zone_name
                                                    ORDER BY hour_of_day) AS grp
        FROM features WHERE label >= 1)
SELECT scenario_id, zone_name, min(hour_of_day)::INT AS start_hour, max(hour_of_day)::INT AS end_hour,
       (max(hour_of_day) - min(hour_of_day) + 1)::INT AS hours, max(label)::INT AS peak_label,
       max(occupancy_ratio) AS peak_occupancy
FROM hot GROUP BY scenario_id, zone_name, grp"""

VENUE_DAILY_SUMMARY_SQL = "WITH " + FEATURES_CTE + "," + POPULATION_PARTS + """,
zone_tot AS (SELECT scenario_id, zone_name, count(*) AS total FROM members GROUP BY ALL),
busiest AS (
  SELECT f.scenario_id, arg_max(f.zone_name, (coalesce(t.total, 0), -f.zone_order)) AS busiest_zone
  FROM frame f LEFT JOIN zone_tot t ON t.scenario_id = f.scenario_id AND t.zone_name = f.zone_name
  GROUP BY f.scenario_id),
peak AS (
  SELECT scenario_id, max(population) AS peak_population,
         arg_min(minute, (-population, minute)) AS first_peak
  FROM population GROUP BY scenario_id),
visitors AS (SELECT scenario_id, count(DISTINCT agent_id) AS visitors FROM clean GROUP BY scenario_id),
surge AS (SELECT scenario_id, count(*) FILTER (WHERE label = 2) AS surge_hours FROM features GROUP BY ALL)
SELECT s.scenario_id, s.venue_id, s.sim_date, coalesce(p.peak_population, 0)::BIGINT AS peak_population,
       (CASE WHEN coalesce(p.peak_population, 0) > 0 THEN p.first_peak END)::INT AS peak_minute,
       coalesce(v.visitors, 0)::BIGINT AS visitors, b.busiest_zone,
       coalesce(g.surge_hours, 0)::BIGINT AS surge_hours
FROM scenarios s
LEFT JOIN peak p ON p.scenario_id = s.scenario_id
LEFT JOIN visitors v ON v.scenario_id = s.scenario_id
LEFT JOIN busiest b ON b.scenario_id = s.scenario_id
LEFT JOIN surge g ON g.scenario_id = s.scenario_id"""

WEATHER_FOOTFALL_SQL = "WITH " + VENUE_POPULATION_CTE + """,
peak AS (SELECT scenario_id, max(population) AS peak_population FROM population GROUP BY scenario_id),
visitors AS (SELECT scenario_id, count(DISTINCT agent_id) AS visitors FROM clean GROUP BY scenario_id),
w AS (
  SELECT CASE WHEN s.weather IS NULL OR trim(s.weather) = '' THEN 'unknown'
              ELSE lower(trim(s.weather)) END AS weather,
         s.venue_type, coalesce(v.visitors, 0) AS visitors, coalesce(p.peak_population, 0) AS peak_population
  FROM scenarios s LEFT JOIN visitors v ON v.scenario_id = s.scenario_id
  LEFT JOIN peak p ON p.scenario_id = s.scenario_id)
SELECT weather, venue_type, count(*) AS scenarios, avg(visitors) AS mean_visitors,
       avg(peak_population) AS mean_peak_population
FROM w GROUP BY weather, venue_type"""

ZONE_CAPACITY_UTILISATION_SQL = "WITH " + MINUTES_CTE + """
SELECT m.scenario_id, m.zone_name, m.hour::INT AS hour,
       count(*) FILTER (WHERE m.count >= 0.85::DOUBLE * f.capacity)::BIGINT AS ticks_near_capacity,
       (count(*) FILTER (WHERE m.count >= 0.85::DOUBLE * f.capacity))::DOUBLE / count(*) AS near_share,
       max(m.count)::BIGINT AS peak_count
FROM minutes m JOIN frame f ON f.scenario_id = m.scenario_id AND f.zone_name = m.zone_name
GROUP BY m.scenario_id, m.zone_name, m.hour"""
