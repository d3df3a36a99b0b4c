"""zoneflow: crowd analytics for venues on Apache Spark.

Positions of people in malls, stadiums, stations and other venues become
per-zone time series: headcount, density, occupancy, entries and exits,
dwell, lagged and rolling trends, pressure from neighbouring zones and
congestion labels.  Every operator is a DataFrame -> DataFrame function, so
one job covers any number of venues and days.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
