"""Declared schemas of the input tables and the fixed output layouts."""

from __future__ import annotations

from pyspark.sql import types as T

POINT = T.StructType([T.StructField("x", T.DoubleType()),
                      T.StructField("y", T.DoubleType())])
POLYGON = T.ArrayType(POINT)

ZONES = T.StructType([
    T.StructField("venue_id", T.StringType()),
    T.StructField("zone_order", T.IntegerType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("zone_type", T.StringType()),
    T.StructField("polygon", POLYGON),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("num_exits", T.IntegerType()),
    T.StructField("neighbors", T.ArrayType(T.StringType())),
])

EXITS = T.StructType([
    T.StructField("venue_id", T.StringType()),
    T.StructField("exit_name", T.StringType()),
    T.StructField("polygon", POLYGON),
])

SCENARIOS = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("venue_id", T.StringType()),
    T.StructField("venue_type", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("cat", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("event_scale", T.IntegerType()),
    T.StructField("is_holiday", T.IntegerType()),
    T.StructField("is_festival", T.IntegerType()),
    T.StructField("weather", T.StringType()),
    T.StructField("temperature_c", T.DoubleType()),
    T.StructField("ev_start", T.IntegerType()),
    T.StructField("ev_end", T.IntegerType()),
    T.StructField("exit_blocked_h", T.IntegerType()),
    T.StructField("exit_blocked_z", T.ArrayType(T.StringType())),
    T.StructField("closing_hour", T.IntegerType()),
    T.StructField("density_change_clip", T.DoubleType()),
    T.StructField("sim_date", T.DateType()),
])

PINGS = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("vx", T.DoubleType()),
    T.StructField("vy", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("desired_speed", T.DoubleType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
])

TRAJECTORIES = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("sim_hour", T.IntegerType()),
    T.StructField("sim_time_s", T.DoubleType()),
    T.StructField("agent_type", T.StringType()),
    T.StructField("dwell_time_min", T.DoubleType()),
    T.StructField("zone_name", T.StringType()),
])

SCENARIO_DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("body", T.StringType()),
])

ZONE_DWELL = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("zone_name", T.StringType()),
    T.StructField("dwell_min", T.DoubleType()),
])

RATE_TERMS = T.StructType([
    T.StructField("scenario_id", T.StringType()),
    T.StructField("from_hour", T.IntegerType()),
    T.StructField("to_hour", T.IntegerType()),
    T.StructField("height", T.DoubleType()),
    T.StructField("peak", T.DoubleType()),
    T.StructField("width", T.DoubleType()),
    T.StructField("min_rate", T.DoubleType()),
])

FEATURE_EXPORTS = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("csv_text", T.StringType()),
])

TABLES = {
    "zones": ZONES,
    "exits": EXITS,
    "scenarios": SCENARIOS,
    "pings": PINGS,
    "trajectories": TRAJECTORIES,
    "scenario_docs": SCENARIO_DOCS,
    "zone_dwell": ZONE_DWELL,
    "rate_terms": RATE_TERMS,
    "feature_exports": FEATURE_EXPORTS,
}

# The 39-column labelled (snapshot-dialect) feature layout: name and type, in
# output order.  Lag columns use underscores; exported files may spell them
# count_t-1, density_t-1 and flow_in_t-1.
SNAPSHOT_FEATURES = [
    ("zone_name", "string"), ("venue_type", "string"), ("count", "double"),
    ("density", "double"), ("occupancy_ratio", "double"), ("avg_speed", "double"),
    ("flow_in", "bigint"), ("avg_dwelltime", "double"), ("flow_out", "bigint"),
    ("flow_imbalance", "bigint"), ("flow_ratio", "double"), ("count_t_1", "double"),
    ("density_t_1", "double"), ("flow_in_t_1", "bigint"), ("count_trend", "double"),
    ("density_change_rate", "double"), ("rolling_count_3h", "double"),
    ("neighbor_density_avg", "double"), ("neighbor_flow_in", "double"),
    ("event_type", "string"), ("event_scale", "int"), ("time_to_event_start", "int"),
    ("time_to_event_end", "int"), ("hour_of_day", "int"), ("day_of_week", "int"),
    ("is_weekend", "int"), ("pressure_score", "double"), ("exit_blocked_flag", "int"),
    ("exits_open_count", "int"), ("zone_capacity", "int"), ("zone_area_sqm", "double"),
    ("num_exits", "int"), ("weather", "string"), ("temperature_c", "double"),
    ("scenario_id", "string"), ("scenario_name", "string"), ("model_used", "string"),
    ("category", "string"), ("label", "int"),
]

# The hourly-distinct dialect layout: two scenario tags, then 35 feature columns.
HOURLY_FEATURES = [
    ("scenario_id", "string"), ("scenario_name", "string"), ("simulation_date", "date"),
    ("zone_name", "string"), ("venue_type", "string"), ("count", "bigint"),
    ("density", "double"), ("occupancy_ratio", "double"), ("avg_speed", "double"),
    ("flow_in", "bigint"), ("avg_dwelltime", "double"), ("flow_out", "bigint"),
    ("flow_imbalance", "bigint"), ("flow_ratio", "double"), ("count_t_1", "double"),
    ("density_t_1", "double"), ("flow_in_t_1", "double"), ("count_trend", "double"),
    ("density_change_rate", "double"), ("rolling_count_3h", "double"),
    ("neighbor_density_avg", "double"), ("neighbor_flow_in", "double"),
    ("event_type", "string"), ("event_scale", "string"), ("time_to_event_start", "int"),
    ("time_to_event_end", "int"), ("hour_of_day", "int"), ("day_of_week", "int"),
    ("is_weekend", "int"), ("pressure_score", "double"), ("exit_blocked_flag", "int"),
    ("exits_open_count", "int"), ("zone_capacity", "int"), ("zone_area_sqm", "double"),
    ("num_exits", "int"), ("weather", "string"), ("temperature_c", "double"),
]

MINUTE_SNAPSHOT = [
    ("scenario_id", "string"), ("zone_name", "string"), ("minute", "int"), ("hour", "int"),
    ("count", "bigint"), ("density", "double"), ("occupancy_ratio", "double"),
    ("avg_speed", "double"), ("flow_in", "bigint"), ("flow_out", "bigint"),
    ("flow_imbalance", "bigint"), ("flow_ratio", "double"), ("avg_dwelltime", "double"),
    ("pressure_score", "double"), ("exit_blocked_flag", "int"), ("exits_open_count", "int"),
    ("time_to_event_start", "int"), ("time_to_event_end", "int"),
]
