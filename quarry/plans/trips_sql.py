"""Expected-result SQL for the trip load, cleanup and trip reports, written for DuckDB over the
raw feed registered as the view ``taxi_trips_raw``.

``CLEANED_TRIPS_CTE`` restates the load rules independently of the Spark expressions:
missing tokens, month/day/year hour:minute times on real calendar dates, plain decimals
rounded half away from zero, then the fixed defaults and the zero-trip delete.
"""

from __future__ import annotations

from quarry.functions.parsing import MISSING_TOKENS
from quarry.plans.sql_parts import half_up

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_TIME = r"(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})"


def present_sql(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR {c} IN ({_TOKENS}) THEN NULL ELSE {c} END"


def time_sql(c: str) -> str:
    def part(i: int) -> str:
        return f"CAST(regexp_extract({c}, '{_TIME}', {i}) AS INTEGER)"

    day = (f"TRY_CAST(printf('%04d-%02d-%02d', {part(3)}, {part(1)}, {part(2)}) AS DATE)")
    ok = (f"regexp_full_match({c}, '{_TIME}') AND {part(4)} <= 23 AND {part(5)} <= 59 "
          f"AND {part(1)} >= 1 AND {part(2)} >= 1 AND {part(3)} >= 1")
    return (f"CASE WHEN ({present_sql(c)}) IS NOT NULL AND {ok} "
            f"THEN CAST({day} AS TIMESTAMP) + to_minutes({part(4)} * 60 + {part(5)}) END")


def number_sql(c: str, precision: int = 10, scale: int = 2) -> str:
    ok = f"regexp_full_match({c}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')"
    cut = f"regexp_replace({c}, '^([+-]?\\d*\\.\\d{{{scale + 1}}})\\d+$', '\\1')"
    return (f"CASE WHEN ({present_sql(c)}) IS NOT NULL AND {ok} "
            f"THEN TRY_CAST(round(TRY_CAST({cut} AS DECIMAL(38,{scale + 1})), {scale}) AS DECIMAL({precision},{scale})) END")


def _loaded_columns() -> str:
    return ",\n    ".join([
        f"coalesce({present_sql('medallion')}, 'UNKNOWN') AS medallion",
        f"coalesce({present_sql('hack_license')}, 'UNKNOWN') AS hack_license",
        f"coalesce({time_sql('pickup_datetime')}, TIMESTAMP '2013-01-01 12:02:00') AS pickup_datetime",
        f"coalesce({time_sql('dropoff_datetime')}, TIMESTAMP '2013-01-01 12:02:00') AS dropoff_datetime",
        f"CAST({number_sql('trip_time_in_secs', 8, 0)} AS INTEGER) AS trip_time_in_secs",
        f"coalesce({number_sql('trip_distance')}, 0) AS trip_distance",
        f"{present_sql('pickup_longitude')} AS pickup_longitude",
        f"{present_sql('pickup_latitude')} AS pickup_latitude",
        f"{present_sql('dropoff_longitude')} AS dropoff_longitude",
        f"{present_sql('dropoff_latitude')} AS dropoff_latitude",
        f"coalesce({present_sql('payment_type')}, 'UNK') AS payment_type",
        f"coalesce({number_sql('fare_amount')}, 0) AS fare_amount",
        f"{number_sql('surcharge')} AS surcharge",
        f"{number_sql('mta_tax')} AS mta_tax",
        f"{number_sql('tip_amount')} AS tip_amount",
        f"{number_sql('tolls_amount')} AS tolls_amount",
        f"{number_sql('total_amount')} AS total_amount",
    ])


LOADED_TRIPS_SQL = f"SELECT\n    {_loaded_columns()}\nFROM taxi_trips_raw"

CLEANED_TRIPS_CTE = (
    f"WITH loaded AS ({LOADED_TRIPS_SQL}),\n"
    "cleaned AS (SELECT * FROM loaded WHERE NOT coalesce(total_amount = 0 OR trip_distance = 0, false))\n"
)

CLEANED_TRIPS_SQL = CLEANED_TRIPS_CTE + "SELECT * FROM cleaned"


def _mean(c: str) -> str:
    return half_up(f"sum(CAST({c} * 100 AS HUGEINT))", f"count({c}) * 100")


AVG_FARE_SQL = CLEANED_TRIPS_CTE + f"SELECT CAST({_mean('total_amount')} AS DECIMAL(19,6)) AS avg_fare FROM cleaned"

FARE_RANGE_SQL = CLEANED_TRIPS_CTE + (
    "SELECT max(total_amount) AS max_total_amount, min(total_amount) AS min_total_amount FROM cleaned")

TOP_DRIVER_SQL = CLEANED_TRIPS_CTE + (
    "SELECT hack_license, count(*) AS total_rides FROM cleaned GROUP BY hack_license "
    "ORDER BY total_rides DESC, hack_license LIMIT 1")

TIPS_BY_PAYMENT_SQL = CLEANED_TRIPS_CTE + (
    f"SELECT payment_type, CAST({_mean('tip_amount')} AS DECIMAL(19,6)) AS avg_tip FROM cleaned GROUP BY payment_type")

HOURLY_DEMAND_SQL = CLEANED_TRIPS_CTE + (
    "SELECT date_trunc('hour', pickup_datetime) AS hour_start, count(*) AS trips, "
    "CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue, "
    f"CAST({_mean('trip_distance')} AS DECIMAL(14,6)) AS avg_distance "
    "FROM cleaned GROUP BY 1")

DRIVER_DAILY_SUMMARY_SQL = CLEANED_TRIPS_CTE + (
    "SELECT hack_license, CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS rides, "
    "CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount, "
    "CAST(sum(tip_amount) AS DECIMAL(20,2)) AS tip_amount, "
    "CAST(sum(trip_distance) AS DECIMAL(20,2)) AS trip_distance "
    "FROM cleaned GROUP BY 1, 2")

TOP_DRIVERS_PER_DAY_SQL = CLEANED_TRIPS_CTE + (
    "SELECT pickup_date, CAST(rank AS INTEGER) AS rank, hack_license, rides FROM ("
    " SELECT pickup_date, hack_license, rides,"
    "  row_number() OVER (PARTITION BY pickup_date ORDER BY rides DESC, hack_license) AS rank"
    " FROM (SELECT CAST(pickup_datetime AS DATE) AS pickup_date, hack_license, count(*) AS rides"
    "       FROM cleaned GROUP BY 1, 2) daily) ranked WHERE rank <= 3")

MEDALLION_DRIVER_COUNTS_SQL = CLEANED_TRIPS_CTE + (
    "SELECT medallion, count(DISTINCT hack_license) AS drivers, count(*) AS rides FROM cleaned GROUP BY medallion")

PAYMENT_DAILY_MIX_SQL = CLEANED_TRIPS_CTE + (
    "SELECT pickup_date, payment_type, trips, total_amount, tip_amount, "
    f"{half_up('trips', 'sum(trips) OVER (PARTITION BY pickup_date)')} AS trip_share FROM ("
    " SELECT CAST(pickup_datetime AS DATE) AS pickup_date, payment_type, count(*) AS trips,"
    " CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount, CAST(sum(tip_amount) AS DECIMAL(20,2)) AS tip_amount"
    " FROM cleaned GROUP BY 1, 2) daily")

DRIVER_SHIFTS_SQL = CLEANED_TRIPS_CTE + """,
marked AS (SELECT *, coalesce(pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 4 HOUR, true) AS starts
  FROM cleaned WINDOW w AS (PARTITION BY hack_license ORDER BY pickup_datetime)),
numbered AS (SELECT *, sum(CASE WHEN starts THEN 1 ELSE 0 END)
  OVER (PARTITION BY hack_license ORDER BY pickup_datetime, starts DESC ROWS UNBOUNDED PRECEDING) AS shift FROM marked)
SELECT hack_license, min(pickup_datetime) AS shift_start, max(pickup_datetime) AS last_pickup, count(*) AS trips,
       sum(trip_time_in_secs) AS driving_secs, CAST(sum(trip_distance) AS DECIMAL(20,2)) AS trip_distance,
       CAST(sum(total_amount) AS DECIMAL(20,2)) AS total_amount
FROM numbered GROUP BY hack_license, shift"""

_BOTH_MONTHS_CTE = CLEANED_TRIPS_CTE.replace(
    "FROM taxi_trips_raw", "FROM (SELECT * FROM taxi_trips_raw UNION ALL BY NAME SELECT * FROM taxi_trips_feb)")


def _cell(c: str, limit: int) -> str:
    value = f"TRY_CAST({c} AS DECIMAL(38,18))"
    usable = f"regexp_full_match({c}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)') AND {value} <> 0 AND abs({value}) <= {limit}"
    return f"CASE WHEN {usable} THEN CAST(floor({value} * 100) AS DECIMAL(18,0)) * 0.01 END"


TRIP_CELL_FLOWS_SQL = _BOTH_MONTHS_CTE + f""",
placed AS (SELECT *, {_cell('pickup_longitude', 180)} AS pickup_lon, {_cell('pickup_latitude', 90)} AS pickup_lat,
  {_cell('dropoff_longitude', 180)} AS dropoff_lon, {_cell('dropoff_latitude', 90)} AS dropoff_lat FROM cleaned)
SELECT pickup_lon, pickup_lat, dropoff_lon, dropoff_lat, count(*) AS trips, sum(total_amount) AS total_amount,
       {half_up('sum(trip_time_in_secs)', 'count(trip_time_in_secs)')} AS avg_secs
FROM placed WHERE pickup_lon IS NOT NULL AND pickup_lat IS NOT NULL AND dropoff_lon IS NOT NULL AND dropoff_lat IS NOT NULL
GROUP BY pickup_lon, pickup_lat, dropoff_lon, dropoff_lat"""

TRIP_SPEED_OUTLIERS_SQL = _BOTH_MONTHS_CTE + """
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips,
       count(*) FILTER (WHERE trip_distance > 0 AND trip_time_in_secs <= 0) AS no_duration,
       count(*) FILTER (WHERE trip_time_in_secs > 0 AND trip_distance * 36 > trip_time_in_secs) AS too_fast
FROM cleaned GROUP BY 1"""

_DEFAULT_TIME = "TIMESTAMP '2013-01-01 12:02:00'"

DROPOFF_WAITS_SQL = _BOTH_MONTHS_CTE + f""",
known AS (SELECT row_number() OVER () AS id, medallion, pickup_datetime AS pickup, dropoff_datetime AS dropoff,
  {_cell('dropoff_longitude', 180)} AS lon, {_cell('dropoff_latitude', 90)} AS lat FROM cleaned
  WHERE medallion <> 'UNKNOWN' AND pickup_datetime <> {_DEFAULT_TIME} AND dropoff_datetime <> {_DEFAULT_TIME}),
waits AS (SELECT k.id, any_value(k.lon) AS lon, any_value(k.lat) AS lat, date_diff('second', any_value(k.dropoff), min(n.pickup)) AS wait
  FROM known k LEFT JOIN known n ON n.medallion = k.medallion AND n.pickup > k.pickup AND n.pickup >= k.dropoff
  WHERE k.lon IS NOT NULL AND k.lat IS NOT NULL GROUP BY k.id)
SELECT lon AS dropoff_lon, lat AS dropoff_lat, count(*) AS dropoffs, count(*) FILTER (WHERE wait <= 14400) AS next_fares,
       {half_up('sum(wait) FILTER (WHERE wait <= 14400)', 'count(*) FILTER (WHERE wait <= 14400)')} AS avg_wait_secs
FROM waits GROUP BY lon, lat"""

DOUBLE_BOOKINGS_SQL = _BOTH_MONTHS_CTE + f"""
SELECT CAST(pickup_datetime AS DATE) AS pickup_date, count(*) AS trips, count(*) FILTER (WHERE busy_until > pickup_datetime) AS double_booked
FROM (SELECT pickup_datetime, max(dropoff_datetime) OVER (PARTITION BY medallion ORDER BY pickup_datetime
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING) AS busy_until
      FROM cleaned WHERE medallion <> 'UNKNOWN' AND pickup_datetime <> {_DEFAULT_TIME} AND dropoff_datetime <> {_DEFAULT_TIME})
GROUP BY 1"""

_PLACES = [("pickup_longitude", 180), ("pickup_latitude", 90), ("dropoff_longitude", 180), ("dropoff_latitude", 90)]

TRIP_SHARING_SQL = _BOTH_MONTHS_CTE + f""",
placed AS (SELECT row_number() OVER () AS id, medallion, pickup_datetime AS pickup,
  {', '.join(f'TRY_CAST({c} AS DECIMAL(38,18)) AS {c}' for c, _ in _PLACES)} FROM cleaned
  WHERE pickup_datetime <> {_DEFAULT_TIME} AND {' AND '.join(f'({_cell(c, limit)}) IS NOT NULL' for c, limit in _PLACES)}),
matched AS (SELECT DISTINCT a.id FROM placed a JOIN placed b
  ON b.pickup >= a.pickup - INTERVAL 10 MINUTE AND b.pickup <= a.pickup + INTERVAL 10 MINUTE AND a.medallion <> b.medallion
  AND {' AND '.join(f'abs(a.{c} - b.{c}) <= 0.01' for c, _ in _PLACES)})
SELECT date_trunc('hour', pickup) AS hour_start, count(*) AS trips, count(matched.id) AS shareable
FROM placed LEFT JOIN matched USING (id) GROUP BY 1"""

TRIP_REPORTS_SQL = CLEANED_TRIPS_CTE + f"""
SELECT 'avg_fare' AS report, '' AS item, {_mean('total_amount')} AS value FROM cleaned
UNION ALL SELECT 'max_total_amount', '', max(total_amount) FROM cleaned
UNION ALL SELECT 'min_total_amount', '', min(total_amount) FROM cleaned
UNION ALL SELECT * FROM (SELECT 'top_driver', hack_license, count(*) FROM cleaned GROUP BY hack_license ORDER BY count(*) DESC, hack_license LIMIT 1)
UNION ALL SELECT 'avg_tip', payment_type, {_mean('tip_amount')} FROM cleaned GROUP BY payment_type"""
