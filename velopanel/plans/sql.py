"""Reference SQL (DuckDB dialect) stating what the plans return.

Each constant is a complete query over the input tables registered as views
under their own names. The test suite runs them in DuckDB and compares the
rows with the Spark plans. Dates and hours are taken in UTC explicitly.
"""

SILVER_CTE = """
silver as (
  select
    cast(station_id as varchar) as station_id,
    cast(num_bikes_available as integer) as bikes_available,
    cast(num_docks_available as integer) as docks_available,
    cast(is_installed as integer) as is_installed,
    cast(is_renting as integer) as is_renting,
    cast(is_returning as integer) as is_returning,
    to_timestamp(last_updated) as status_timestamp,
    cast(timezone('UTC', to_timestamp(last_updated)) as date) as status_date,
    cast(extract(hour from timezone('UTC', to_timestamp(last_updated))) as bigint) as status_hour,
    cast(extract(dow from timezone('UTC', to_timestamp(last_updated))) as bigint) as day_of_week_num,
    last_updated as epoch_seconds,
    system_id
  from station_snapshots
)"""

FACT_AVAILABILITY_CTE = """
fact_av as (
  select
    md5(station_id || strftime(timezone('UTC', status_timestamp), '%Y-%m-%d %H:%M:%S') || '+00') as availability_fact_id,
    station_id, status_date as date_key, cast(status_hour as integer) as hour_key, status_timestamp,
    bikes_available, docks_available,
    bikes_available + docks_available as total_capacity,
    case when bikes_available + docks_available = 0 then 0.0
         else bikes_available * 1.0 / (bikes_available + docks_available) end as bike_availability_ratio
  from silver where is_installed = 1
)"""

FACT_PROXY_CTE = """
ordered as (
  select *,
    lag(bikes_available) over w as lag_b,
    lag(docks_available) over w as lag_d
  from silver
  where is_installed = 1 and is_renting = 1 and is_returning = 1
  window w as (partition by station_id order by status_timestamp asc nulls last,
               bikes_available asc nulls last, docks_available asc nulls last)
),
fact_px as (
  select
    md5(station_id || strftime(timezone('UTC', status_timestamp), '%Y-%m-%d %H:%M:%S') || '+00') as target_proxy_fact_id,
    station_id, status_date as date_key, cast(status_hour as integer) as hour_key, status_timestamp,
    bikes_available, docks_available,
    coalesce(lag_b, bikes_available) as prev_bikes_available,
    coalesce(lag_d, docks_available) as prev_docks_available,
    coalesce(greatest(coalesce(lag_b, bikes_available) - bikes_available, 0), 0) as demand_departures_proxy,
    coalesce(greatest(coalesce(lag_d, docks_available) - docks_available, 0), 0) as supply_arrivals_proxy,
    coalesce(greatest(coalesce(lag_b, bikes_available) - bikes_available, 0), 0)
      - coalesce(greatest(coalesce(lag_d, docks_available) - docks_available, 0), 0) as net_demand_pressure_proxy
  from ordered
)"""

DIM_TIME_CTE = """
dim_time as (
  select date_key, cast(dayofweek(date_key) as bigint) as day_of_week, dayname(date_key) as day_name,
         cast(month(date_key) as bigint) as month, cast(year(date_key) as bigint) as year
  from (select distinct status_date as date_key from silver)
)"""

DIM_HOUR_CTE = """
dim_hour as (
  select hour_key,
    case when hour_key between 6 and 10 then 'morning_peak'
         when hour_key between 17 and 21 then 'evening_peak' else 'off_peak' end as demand_window
  from (select distinct status_hour as hour_key from silver)
)"""

TRAINING_MART_CTE = """
mart_training as (
  select f.station_id, f.date_key, f.hour_key, t.day_of_week, t.day_name, h.demand_window,
    avg(f.bikes_available) as avg_bikes_available, avg(f.docks_available) as avg_docks_available,
    cast(sum(f.demand_departures_proxy) as bigint) as target_demand_proxy,
    cast(sum(f.supply_arrivals_proxy) as bigint) as target_supply_proxy,
    avg(f.net_demand_pressure_proxy) as avg_net_demand_pressure_proxy
  from fact_px f join dim_time t using (date_key) join dim_hour h on h.hour_key = f.hour_key
  group by all
)"""

GOLD_CTES = ",".join([SILVER_CTE, FACT_AVAILABILITY_CTE, FACT_PROXY_CTE, DIM_TIME_CTE, DIM_HOUR_CTE, TRAINING_MART_CTE])


def _with(body: str) -> str:
    return "with " + GOLD_CTES + "\n" + body


SILVER_STATION_STATUS = _with(
    "select station_id, bikes_available, docks_available, is_installed, is_renting, is_returning, "
    "status_timestamp, status_date, status_hour, day_of_week_num from silver"
)
DIM_TIME = _with("select * from dim_time")
DIM_HOUR = _with("select * from dim_hour")
FACT_STATION_AVAILABILITY = _with("select * from fact_av")
FACT_STATION_HOURLY_TARGET_PROXY = _with("select * from fact_px")
MART_HOURLY_DEMAND_PROXY = _with("""
select f.date_key, f.hour_key, t.day_name, h.demand_window,
  count(distinct f.station_id) as active_station_count,
  avg(f.bike_availability_ratio) as avg_bike_availability_ratio
from fact_av f join dim_time t using (date_key) join dim_hour h on h.hour_key = f.hour_key
group by all""")
MART_STATION_HOURLY_TARGET_TRAINING = _with("select * from mart_training")

FEATURE_ROWS_CTE = """
av_rows as (
  select station_id, status_timestamp as event_timestamp, cast(bikes_available as bigint) as bikes_available,
    cast(docks_available as bigint) as docks_available, cast(bike_availability_ratio as float) as bike_availability_ratio,
    bikes_available as tb, docks_available as td
  from fact_av
),
tg_rows as (
  select station_id, status_timestamp as event_timestamp,
    cast(demand_departures_proxy as bigint) as demand_departures_proxy,
    cast(supply_arrivals_proxy as bigint) as supply_arrivals_proxy,
    cast(net_demand_pressure_proxy as bigint) as net_demand_pressure_proxy,
    bikes_available as tb, docks_available as td,
    demand_departures_proxy as tdep, supply_arrivals_proxy as tarr
  from fact_px
),
av_one as (
  select * from av_rows where event_timestamp is not null
  qualify row_number() over (partition by station_id, event_timestamp order by tb desc nulls first, td desc nulls first) = 1
),
tg_one as (
  select * from tg_rows where event_timestamp is not null
  qualify row_number() over (partition by station_id, event_timestamp
    order by tb desc nulls first, td desc nulls first, tdep asc, tarr asc) = 1
)"""

STATION_HOURLY_FEATURES = _with("," + FEATURE_ROWS_CTE.lstrip() + """
select station_id, event_timestamp, bikes_available, docks_available, bike_availability_ratio from av_rows""")
STATION_HOURLY_TARGETS = _with("," + FEATURE_ROWS_CTE.lstrip() + """
select station_id, event_timestamp, demand_departures_proxy, supply_arrivals_proxy, net_demand_pressure_proxy from tg_rows""")

FEATURE_POINT_IN_TIME = _with("," + FEATURE_ROWS_CTE.lstrip() + """,
a as (
  select r.request_id, r.station_id, r.event_timestamp, v.event_timestamp as fts,
    v.bikes_available, v.docks_available, v.bike_availability_ratio
  from feature_requests r asof left join av_one v
    on r.station_id = v.station_id and r.event_timestamp >= v.event_timestamp
),
t as (
  select r.request_id, v.event_timestamp as fts,
    v.demand_departures_proxy, v.supply_arrivals_proxy, v.net_demand_pressure_proxy
  from feature_requests r asof left join tg_one v
    on r.station_id = v.station_id and r.event_timestamp >= v.event_timestamp
)
select a.request_id, a.station_id, a.event_timestamp,
  case when a.fts >= a.event_timestamp - interval 30 day then a.bikes_available end as bikes_available,
  case when a.fts >= a.event_timestamp - interval 30 day then a.docks_available end as docks_available,
  case when a.fts >= a.event_timestamp - interval 30 day then a.bike_availability_ratio end as bike_availability_ratio,
  case when t.fts >= a.event_timestamp - interval 30 day then t.demand_departures_proxy end as demand_departures_proxy,
  case when t.fts >= a.event_timestamp - interval 30 day then t.supply_arrivals_proxy end as supply_arrivals_proxy,
  case when t.fts >= a.event_timestamp - interval 30 day then t.net_demand_pressure_proxy end as net_demand_pressure_proxy
from a join t using (request_id)""")

FEATURE_MATERIALIZE_LATEST = _with("," + FEATURE_ROWS_CTE.lstrip() + """
select station_id, event_timestamp, bikes_available, docks_available, bike_availability_ratio
from av_one qualify row_number() over (partition by station_id order by event_timestamp desc) = 1""")

FEATURE_LOOKUP = _with("," + FEATURE_ROWS_CTE.lstrip() + """,
latest as (
  select station_id, event_timestamp, bikes_available, docks_available, bike_availability_ratio
  from av_one qualify row_number() over (partition by station_id order by event_timestamp desc) = 1
)
select k.station_id, l.event_timestamp, l.bikes_available, l.docks_available, l.bike_availability_ratio
from (select distinct station_id from feature_requests) k left join latest l using (station_id)""")

FEATURE_ALIGNED_WINDOWS = _with("," + FEATURE_ROWS_CTE.lstrip() + """
select station_id, to_timestamp((epoch_us(event_timestamp) // 3600000000 + 1) * 3600) as window_end,
  event_timestamp, bikes_available, docks_available, bike_availability_ratio
from av_one
qualify row_number() over (partition by station_id, epoch_us(event_timestamp) // 3600000000 order by event_timestamp desc) = 1""")

SNAPSHOT_KEYS_CTE = """
snap as (
  select *, cast(timezone('UTC', to_timestamp(last_updated)) as date) as date_key
  from station_snapshots where last_updated is not null
)"""

STATION_OUTAGE_EPISODES = _with(""",
states as (
  select station_id, status_timestamp,
    max(case when coalesce(is_installed <> 1, true) or coalesce(is_renting <> 1, true)
              or coalesce(is_returning <> 1, true) then 1 else 0 end) as down,
    max(case when coalesce(is_installed <> 1, true) then 1 else 0 end) as uninstalled
  from silver where status_timestamp is not null group by all
),
runs as (
  select *,
    sum(1 - down) over (partition by station_id order by status_timestamp rows unbounded preceding) as run_no,
    min(case when down = 0 then status_timestamp end) over (
      partition by station_id order by status_timestamp rows between 1 following and unbounded following) as next_up
  from states
)
select station_id, min(status_timestamp) as started_at, max(next_up) as ended_at,
  count(*) as down_snapshots, max(uninstalled) = 1 as uninstalled
from runs where down = 1 group by station_id, run_no""")

STATION_EMPTY_FULL_TIME = _with(""",
last_at as (
  select station_id, status_timestamp, bikes_available as b, docks_available as d
  from fact_av where status_timestamp is not null
  qualify row_number() over (partition by station_id, status_timestamp
                             order by bikes_available desc nulls first, docks_available desc nulls first) = 1
),
spans as (
  select station_id, cast(epoch(status_timestamp) as bigint) as t0,
    cast(epoch(lead(status_timestamp) over (partition by station_id order by status_timestamp)) as bigint) as t1,
    case when b = 0 and d > 0 then 1 else 0 end as e, case when d = 0 and b > 0 then 1 else 0 end as f
  from last_at
),
days as (
  select *, unnest(range(t0 // 86400, (t1 - 1) // 86400 + 1)) as day from spans where t1 is not null
),
seg as (
  select station_id, e, f, date '1970-01-01' + cast(day as integer) as date_key,
    least(t1, (day + 1) * 86400) - greatest(t0, day * 86400) as secs
  from days
)
select station_id, date_key, cast(sum(secs) as bigint) as observed_seconds,
  cast(sum(secs * e) as bigint) as empty_seconds, cast(sum(secs * f) as bigint) as full_seconds
from seg where secs > 0 group by all""")

SYSTEM_DAILY_SUMMARY = _with(",\n" + SNAPSHOT_KEYS_CTE.lstrip() + """,
snaps as (
  select system_id, date_key, count(distinct station_id) as stations, count(*) as snapshots from snap group by all
),
members as (select distinct station_id, system_id from station_snapshots),
px as (
  select m.system_id, f.date_key, sum(f.demand_departures_proxy) as proxy_departures
  from fact_px f join members m using (station_id) where f.date_key is not null group by all
),
tr as (
  select system_id, cast(timezone('UTC', started_at) as date) as date_key, count(distinct trip_id) as trips,
    count(distinct case when ended_at is null then trip_id end) as open_trips
  from trips group by all
),
keys as (select system_id, date_key from snaps union select system_id, date_key from tr)
select k.system_id, k.date_key, coalesce(s.stations, 0) as stations, coalesce(s.snapshots, 0) as snapshots,
  cast(coalesce(p.proxy_departures, 0) as bigint) as proxy_departures,
  coalesce(t.trips, 0) as trips, coalesce(t.open_trips, 0) as open_trips
from keys k left join snaps s using (system_id, date_key) left join tr t using (system_id, date_key)
  left join px p using (system_id, date_key)""")

STATION_ACTIVITY_TOP_K = """
with counts as (
  select system_id, cast(timezone('UTC', started_at) as date) as date_key, station_id,
    count(distinct trip_id) as trips_started
  from trips group by all
)
select system_id, date_key,
  cast(row_number() over (partition by system_id, date_key order by trips_started desc, station_id asc) as integer)
    as station_rank,
  station_id, trips_started
from counts
qualify station_rank <= 5"""

STATION_TRIP_BALANCE = """
with t as (select * from trips qualify row_number() over (partition by trip_id) = 1),
dep as (
  select station_id, cast(timezone('UTC', started_at) as date) as date_key, count(*) as departures
  from t group by all
),
ret as (
  select end_station_id as station_id, cast(timezone('UTC', ended_at) as date) as date_key, count(*) as returns
  from t where ended_at is not null and end_station_id is not null group by all
)
select station_id, date_key, coalesce(departures, 0) as departures, coalesce(returns, 0) as returns,
  coalesce(departures, 0) - coalesce(returns, 0) as net_outflow
from dep full join ret using (station_id, date_key)"""

TRIP_DATA_QUALITY = """
with known as (select distinct station_id from station_snapshots)
select system_id, count(*) as trip_rows, count(distinct trip_id) as distinct_trips,
  count(*) - count(distinct trip_id) as duplicate_rows,
  count(distinct case when ended_at is null then trip_id end) as open_trips,
  count(distinct case when ended_at < started_at then trip_id end) as negative_duration,
  count(distinct case when station_id not in (select station_id from known where station_id is not null)
                      then trip_id end) as unknown_start
from trips group by system_id"""

STATION_DAILY_COVERAGE = "with " + SNAPSHOT_KEYS_CTE.lstrip() + """,
sys as (select system_id, date_key, count(distinct last_updated) as system_polls from snap group by all),
st as (
  select station_id, date_key, min(system_id) as system_id, count(distinct last_updated) as station_polls
  from snap group by station_id, date_key
)
select st.station_id, st.date_key, st.system_id, sys.system_polls, st.station_polls,
  sys.system_polls - st.station_polls as missing_polls
from st left join sys using (system_id, date_key)"""

DUPLICATE_SNAPSHOT_REPORT = """
with per_key as (
  select system_id, station_id, last_updated, count(*) as n,
    count(distinct (num_bikes_available, num_docks_available, is_installed, is_renting, is_returning)) as versions
  from station_snapshots where last_updated is not null group by all
)
select system_id, sum(n) as snapshot_rows, count(*) as distinct_keys,
  count(*) filter (where n > 1) as repeated_keys, count(*) filter (where versions > 1) as conflicting_keys,
  sum(n) - count(*) as extra_rows
from per_key group by system_id"""

LATE_LOAD_REPORT = """
select load_id, max(loaded_at) as loaded_at, count(*) as row_count,
  to_timestamp(min(last_updated)) as min_snapshot, to_timestamp(max(last_updated)) as max_snapshot,
  count(*) filter (where last_updated * 1000000 < epoch_us(loaded_at) - 7200000000) as late_rows,
  count(*) filter (where last_updated is null) as null_time_rows
from station_snapshots group by load_id"""

POLL_GAP_REPORT = """
with polls as (select distinct system_id, last_updated from station_snapshots where last_updated is not null),
seq as (
  select system_id, lag(last_updated) over (partition by system_id order by last_updated) as prev, last_updated
  from polls
)
select system_id, to_timestamp(prev) as gap_start, to_timestamp(last_updated) as gap_end,
  last_updated - prev as gap_seconds
from seq where last_updated - prev > 3 * 3600"""

DEMAND_WINDOW_SQL = """case when {h} between 6 and 10 then 'morning_peak'
  when {h} between 17 and 21 then 'evening_peak' else 'off_peak' end"""

MART_HOURS_CTE = """
m as (
  select *, cast(date_key as timestamp) + to_hours(hour_key) as h from mart_training
)"""

HOURLY_LAG_FEATURES = _with(",\n" + MART_HOURS_CTE.lstrip() + """
select a.station_id, a.date_key, a.hour_key, a.target_demand_proxy,
  b1.target_demand_proxy as lag_1h, b24.target_demand_proxy as lag_24h, b168.target_demand_proxy as lag_168h
from m a
  left join m b1 on b1.station_id = a.station_id and b1.h = a.h - interval 1 hour
  left join m b24 on b24.station_id = a.station_id and b24.h = a.h - interval 24 hour
  left join m b168 on b168.station_id = a.station_id and b168.h = a.h - interval 168 hour""")

ROLLING_STATION_FEATURES = _with(",\n" + MART_HOURS_CTE.lstrip() + """
select a.station_id, a.date_key, a.hour_key, count(b.h) as prior_hours,
  avg(b.target_demand_proxy) as mean_demand_7d, avg(b.target_supply_proxy) as mean_supply_7d
from m a left join m b
  on b.station_id = a.station_id and b.h >= a.h - interval 168 hour and b.h < a.h
group by a.station_id, a.date_key, a.hour_key""")

TRIP_TARGET_TRAINING_CTE = ",\n" + MART_HOURS_CTE.lstrip() + """,
trip_hours as (
  select station_id, date_trunc('hour', timezone('UTC', started_at)) as h, count(distinct trip_id) as n
  from trips group by all
),
trip_training as (
  select m.station_id, m.date_key, m.hour_key, m.day_of_week, m.day_name, m.demand_window,
    m.avg_bikes_available, m.avg_docks_available, m.target_demand_proxy, m.target_supply_proxy,
    m.avg_net_demand_pressure_proxy, coalesce(t.n, 0) as trips_started
  from m left join trip_hours t on t.station_id = m.station_id and t.h = m.h
)"""

TRIP_TARGET_TRAINING = _with(TRIP_TARGET_TRAINING_CTE + "\nselect * from trip_training")

PROXY_VS_TRIPS_ERROR = _with(TRIP_TARGET_TRAINING_CTE + """
select s.system_id, count(*) as station_hours, cast(sum(target_demand_proxy) as bigint) as proxy_total,
  cast(sum(trips_started) as bigint) as trips_total,
  avg(abs(target_demand_proxy - trips_started)) as mae, avg(target_demand_proxy - trips_started) as bias
from trip_training left join (select station_id, min(system_id) as system_id from station_snapshots group by 1) s
  using (station_id)
group by s.system_id""")

LATEST_FORECASTS_CTE = """
latest_forecast as (
  select model_name, station_id, hour_start, forecast_id, predicted_departures, generated_at,
    count(*) over (partition by model_name, station_id, hour_start) as issues
  from forecasts
  qualify row_number() over (partition by model_name, station_id, hour_start
                             order by generated_at desc, forecast_id desc) = 1
)"""

FORECAST_LATEST_ISSUE = "with " + LATEST_FORECASTS_CTE.lstrip() + "\nselect * from latest_forecast"

SHADOW_VALIDATION = "with " + LATEST_FORECASTS_CTE.lstrip() + """,
scored as (
  select f.model_name, f.forecast_id, f.predicted_departures as p, count(distinct t.trip_id) as actual
  from latest_forecast f left join trips t
    on t.station_id = f.station_id and t.started_at >= f.hour_start and t.started_at < f.hour_start + interval 1 hour
  where f.predicted_departures is not null
  group by f.model_name, f.forecast_id, f.predicted_departures
)
select model_name, count(*) as n, avg(abs(p - actual)) as mae, sqrt(avg((p - actual) * (p - actual))) as rmse,
  avg(p - actual) as bias, cast(sum(actual) as bigint) as actual_total
from scored group by model_name"""

MART_HOURLY_BY_SYSTEM = _with("""
select system_id, status_date as date_key, cast(status_hour as integer) as hour_key,
  """ + DEMAND_WINDOW_SQL.format(h="status_hour") + """ as demand_window,
  count(distinct station_id) as active_station_count,
  avg(case when bikes_available + docks_available = 0 then 0.0
           else bikes_available * 1.0 / (bikes_available + docks_available) end) as avg_bike_availability_ratio
from silver where is_installed = 1 and status_timestamp is not null
group by all""")

MART_LOCAL_TIME_TRAINING = _with(""",
px_local as (
  select o.system_id, fs.timezone, o.station_id, timezone(fs.timezone, o.status_timestamp) as lt,
    o.bikes_available as b, o.docks_available as d,
    coalesce(greatest(coalesce(lag_b, bikes_available) - bikes_available, 0), 0) as dep,
    coalesce(greatest(coalesce(lag_d, docks_available) - docks_available, 0), 0) as arr
  from ordered o join feed_systems fs using (system_id)
  where o.status_timestamp is not null
)
select system_id, timezone, station_id, cast(lt as date) as local_date, cast(hour(lt) as integer) as local_hour,
  cast(dayofweek(cast(lt as date)) as bigint) as day_of_week, dayname(cast(lt as date)) as day_name,
  """ + DEMAND_WINDOW_SQL.format(h="hour(lt)") + """ as demand_window,
  avg(b) as avg_bikes_available, avg(d) as avg_docks_available, cast(sum(dep) as bigint) as target_demand_proxy,
  cast(sum(arr) as bigint) as target_supply_proxy, avg(dep - arr) as avg_net_demand_pressure_proxy
from px_local group by all""")

ENDPOINT_URLS = """
with e as (select distinct system_id, base_url, is_active, unnest(endpoints) as endpoint from feed_systems)
select system_id, endpoint, regexp_replace(base_url, '/+$', '') || '/' || regexp_replace(endpoint, '^/+', '') as url,
  is_active
from e"""

FEED_ENDPOINT_COVERAGE = """
with declared as (select distinct system_id, unnest(endpoints) as endpoint from feed_systems),
seen as (
  select system_id, endpoint, count(*) as fetches, count(distinct payload) as distinct_bodies,
    min(fetched_at) as first_fetched, max(fetched_at) as last_fetched
  from feed_payloads group by all
)
select system_id, endpoint, d.endpoint is not null as declared, coalesce(s.fetches, 0) as fetches,
  coalesce(s.distinct_bodies, 0) as distinct_bodies, s.first_fetched, s.last_fetched
from (select system_id, endpoint from declared union select system_id, endpoint from seen) k
  left join declared d using (system_id, endpoint) left join seen s using (system_id, endpoint)"""

# Envelope of each payload: the parsed body, its archive path and its reported time.
PAYLOAD_ENVELOPE_CTE = """
parsed as (
  select p.record_id, p.system_id, p.endpoint, p.fetched_at, p.payload, f.system_code as source,
    try_cast(p.payload as json) as j,
    timezone('UTC', p.fetched_at) as fu
  from feed_payloads p left join feed_systems f using (system_id)
),
env as (
  select *,
    source || '/' || replace(replace(endpoint, '/', '_'), '.json', '') || '/' || strftime(fu, '%Y/%m/%d/%H')
      || '/payload_' || strftime(fu, '%Y%m%dT%H%M%SZ') || '.json' as raw_path,
    json_type(j, '$.last_updated') as lu_type,
    trim(j ->> '$.last_updated') as lu_text,
    case when json_type(j, '$.data.stations') = 'ARRAY' then json_extract(j, '$.data.stations') end as sts
  from parsed
),
env_times as (
  select *,
    case when lu_type in ('BIGINT', 'UBIGINT') then cast(lu_text as bigint)
         when lu_type = 'VARCHAR' and regexp_full_match(lu_text, '-?[0-9]+') then cast(lu_text as bigint)
         when lu_type = 'VARCHAR' then cast(epoch(try_cast(lu_text as timestamptz)) as bigint)
    end as last_updated,
    try_cast(j ->> '$.ttl' as bigint) as ttl,
    cast(coalesce(json_array_length(sts), 0) as integer) as station_count
  from env
)"""

INGEST_FEED_RECORDS = "with " + PAYLOAD_ENVELOPE_CTE.lstrip() + """
select record_id, endpoint, source, replace(replace(endpoint, '/', '_'), '.json', '') as feed, raw_path,
  case when json_type(j) <> 'OBJECT' or json_type(j) is null or lu_type is null then ''
       else coalesce(j ->> '$.last_updated', '') end as ingested_at
from env_times"""

BRONZE_PARENT_ROWS = "with " + PAYLOAD_ENVELOPE_CTE.lstrip() + """
select record_id, endpoint, raw_path, last_updated, ttl, station_count
from env_times where suffix(endpoint, 'station_status.json')"""

LOADED_STATUS_CTE = """
positions as (
  select record_id, last_updated, ttl, sts, unnest(range(cast(station_count as bigint))) as position
  from env_times where suffix(endpoint, 'station_status.json')
),
st as (select *, json_extract(sts, '$[' || position || ']') as s from positions),
loaded as (
  select record_id, cast(position as integer) as position, last_updated, ttl,
    s ->> '$.station_id' as station_id,
    try_cast(s ->> '$.num_bikes_available' as bigint) as num_bikes_available,
    try_cast(s ->> '$.num_docks_available' as bigint) as num_docks_available,
    case json_type(s, '$.is_installed') when 'BOOLEAN' then cast(cast(s ->> '$.is_installed' as boolean) as integer)
      else try_cast(s ->> '$.is_installed' as integer) end as is_installed,
    case json_type(s, '$.is_renting') when 'BOOLEAN' then cast(cast(s ->> '$.is_renting' as boolean) as integer)
      else try_cast(s ->> '$.is_renting' as integer) end as is_renting,
    case json_type(s, '$.is_returning') when 'BOOLEAN' then cast(cast(s ->> '$.is_returning' as boolean) as integer)
      else try_cast(s ->> '$.is_returning' as integer) end as is_returning,
    try_cast(s ->> '$.num_bikes_disabled' as bigint) as num_bikes_disabled
  from st
)"""

BRONZE_LOAD_STATUS = "with " + PAYLOAD_ENVELOPE_CTE.lstrip() + "," + LOADED_STATUS_CTE + "\nselect * from loaded"

PAYLOAD_PROFILE = "with " + PAYLOAD_ENVELOPE_CTE.lstrip() + """
select record_id, system_id, endpoint, coalesce(json_type(j) = 'OBJECT', false) as parsed,
  case when not parsed then 'other' when lu_type is null then 'absent' when lu_type = 'NULL' then 'null'
       when lu_type in ('BIGINT', 'UBIGINT') then 'integer' when lu_type = 'VARCHAR' then 'text' else 'other' end as time_kind,
  case when not parsed then 'other' when json_type(j, '$.data') is null then 'absent'
       when json_type(j, '$.data') = 'NULL' then 'null' when station_count = 0 then 'empty' else 'stations' end as data_kind,
  station_count, cast(floor((epoch_us(fetched_at) - last_updated * 1000000) / 1000000) as bigint) as lag_seconds
from env_times"""

BRONZE_SCHEMA_INFER = "with " + PAYLOAD_ENVELOPE_CTE.lstrip() + "," + LOADED_STATUS_CTE + """,
keyed as (select last_updated, s, unnest(json_keys(s)) as field from st),
kinds as (
  select field, last_updated, case json_type(s -> field) when 'VARCHAR' then 'string' when 'BIGINT' then 'integer'
    when 'UBIGINT' then 'integer' when 'DOUBLE' then 'number' when 'NULL' then null else lower(json_type(s -> field)) end as kind
  from keyed
)
select field, count(*) as entries, count(kind) as non_null,
  list_sort(coalesce(list(distinct kind) filter (kind is not null), [])) as kinds, min(last_updated) as first_seen
from kinds group by field"""

# Gold over station_snapshots plus every loaded status row appended as it is.
BRONZE_ALL_CTE = """
bronze_all as (
  select last_updated, station_id, num_bikes_available, num_docks_available,
    is_installed, is_renting, is_returning, system_id
  from station_snapshots
  union all
  select last_updated, station_id, num_bikes_available, num_docks_available,
    is_installed, is_renting, is_returning, null as system_id
  from loaded
)"""
APPENDED_GOLD_CTES = GOLD_CTES.replace("from station_snapshots", "from bronze_all", 1)
APPENDED_TRAINING_MART = ("with " + PAYLOAD_ENVELOPE_CTE.lstrip() + "," + LOADED_STATUS_CTE + ","
                          + BRONZE_ALL_CTE + "," + APPENDED_GOLD_CTES + "\nselect * from mart_training")

# Query name -> reference SQL, for the queries whose result SQL can state.
STATION_OD_DAILY_FLOWS = """
with once as (select distinct trip_id, station_id, end_station_id, started_at, ended_at from trips),
timed as (select *, case when ended_at >= started_at then epoch_us(ended_at) - epoch_us(started_at) end / 1e6 as s from once)
select station_id as start_station_id, end_station_id, cast(started_at as date) as date_key,
  count(*) as trips, count(s) as timed_trips, avg(s) as mean_duration_seconds
from timed group by all
"""

STATION_AVAILABILITY_PROFILE = f"""
with f as ({FACT_STATION_AVAILABILITY}),
r as (select *, bike_availability_ratio is not null as rated from f where status_timestamp is not null)
select station_id, dayofweek(date_key) as day_of_week, hour_key, count(*) as snapshots,
  avg(bike_availability_ratio) as avg_bike_availability_ratio,
  avg(case when rated then cast(bikes_available = 0 and docks_available > 0 as int) end) as empty_share,
  avg(case when rated then cast(docks_available = 0 and bikes_available > 0 as int) end) as full_share
from r group by all
"""

FEATURE_VIEW_FRESHNESS = f"""
with polls as (select max(fetched_at) as f from feed_payloads where endpoint like '%station_status.json'),
v as (
  select 'station_hourly_features' as feature_view, event_timestamp as t from ({STATION_HOURLY_FEATURES})
  union all select 'station_hourly_targets', event_timestamp from ({STATION_HOURLY_TARGETS}))
select feature_view, max(t) as newest_event, any_value(f) as newest_fetch,
  count(*) filter (epoch_us(f) - epoch_us(t) between 0 and 30 * 86400 * 1000000::bigint) as rows_in_ttl,
  (epoch_us(any_value(f)) - epoch_us(max(t))) / 1e6 as lag_seconds
from v, polls group by feature_view
"""

STATION_REBALANCING_ESTIMATE = """
WITH counted AS (
    SELECT station_id, last_updated AS t1, max(num_bikes_available) AS bikes
    FROM station_snapshots
    WHERE is_installed = 1 AND is_renting = 1 AND is_returning = 1
      AND last_updated IS NOT NULL AND num_bikes_available IS NOT NULL
    GROUP BY ALL
), intervals AS (
    SELECT station_id, t1, lag(t1) OVER w AS t0, bikes - lag(bikes) OVER w AS change
    FROM counted WINDOW w AS (PARTITION BY station_id ORDER BY t1)
), departures AS (
    SELECT i.station_id, i.t1, count(DISTINCT trip_id) AS n
    FROM intervals i JOIN trips t ON t.station_id = i.station_id AND epoch(started_at) > t0 AND epoch(started_at) <= t1
    GROUP BY ALL
), returned AS (
    SELECT i.station_id, i.t1, count(DISTINCT trip_id) AS n
    FROM intervals i JOIN trips t ON t.end_station_id = i.station_id AND epoch(ended_at) > t0 AND epoch(ended_at) <= t1
    GROUP BY ALL
), moved AS (
    SELECT i.station_id, i.t1, change + coalesce(d.n, 0) - coalesce(r.n, 0) AS bikes
    FROM intervals i LEFT JOIN departures d USING (station_id, t1) LEFT JOIN returned r USING (station_id, t1)
    WHERE t0 IS NOT NULL
)
SELECT station_id, CAST(make_timestamp(t1 * 1000000) AS DATE) AS date_key, count(*) AS intervals,
    CAST(sum(greatest(bikes, 0)) AS BIGINT) AS bikes_added, CAST(sum(greatest(-bikes, 0)) AS BIGINT) AS bikes_removed
FROM moved GROUP BY ALL
"""

STATION_ALERTS = """
WITH rows AS (
    SELECT station_id, last_updated AS t, num_bikes_available AS b, num_docks_available AS d,
        CASE WHEN b = 0 AND d > 0 THEN 'empty' WHEN d = 0 AND b > 0 THEN 'full' ELSE 'ok' END AS state
    FROM station_snapshots WHERE is_installed = 1 AND last_updated IS NOT NULL
), followed AS (
    SELECT *, lag(state) OVER (PARTITION BY station_id ORDER BY t, b NULLS LAST, d NULLS LAST) AS before FROM rows
)
SELECT station_id, to_timestamp(t) AS alert_time, state, min(b) AS bikes_available, min(d) AS docks_available
FROM followed WHERE state <> 'ok' AND state IS DISTINCT FROM before GROUP BY station_id, t, state
"""

DISTINCT_PAYLOADS = """
SELECT arg_min(record_id, (fetched_at, record_id)) AS record_id, system_id, endpoint, min(fetched_at) AS fetched_at, count(*) AS copies_seen
FROM feed_payloads GROUP BY system_id, endpoint, payload
"""

TRIP_COUNTS = """
SELECT station_id, date_trunc('hour', started_at) AS hour_start, count(DISTINCT trip_id) AS trips_started,
    count(DISTINCT trip_id) FILTER (rider_type = 'member') AS member_trips,
    count(DISTINCT trip_id) FILTER (rider_type = 'casual') AS casual_trips
FROM trips GROUP BY ALL
"""

REFERENCE_SQL = {
    "silver_station_status": SILVER_STATION_STATUS,
    "dim_time": DIM_TIME,
    "dim_hour": DIM_HOUR,
    "fact_station_availability": FACT_STATION_AVAILABILITY,
    "fact_station_hourly_target_proxy": FACT_STATION_HOURLY_TARGET_PROXY,
    "mart_hourly_demand_proxy": MART_HOURLY_DEMAND_PROXY,
    "mart_station_hourly_target_training": MART_STATION_HOURLY_TARGET_TRAINING,
    "gold_rebuild": MART_STATION_HOURLY_TARGET_TRAINING,
    "station_hourly_features": STATION_HOURLY_FEATURES,
    "station_hourly_targets": STATION_HOURLY_TARGETS,
    "feature_point_in_time": FEATURE_POINT_IN_TIME,
    "feature_materialize_latest": FEATURE_MATERIALIZE_LATEST,
    "feature_lookup": FEATURE_LOOKUP,
    "feature_aligned_windows": FEATURE_ALIGNED_WINDOWS,
    "stream_dedup_payloads": DISTINCT_PAYLOADS,
    "stream_feature_serving": FEATURE_MATERIALIZE_LATEST,
    "stream_station_alerts": STATION_ALERTS,
    "stream_trip_counts": TRIP_COUNTS,
    "feature_view_freshness": FEATURE_VIEW_FRESHNESS,
    "station_availability_profile": STATION_AVAILABILITY_PROFILE,
    "station_od_daily_flows": STATION_OD_DAILY_FLOWS,
    "station_outage_episodes": STATION_OUTAGE_EPISODES,
    "station_empty_full_time": STATION_EMPTY_FULL_TIME,
    "system_daily_summary": SYSTEM_DAILY_SUMMARY,
    "station_activity_top_k": STATION_ACTIVITY_TOP_K,
    "station_trip_balance": STATION_TRIP_BALANCE,
    "station_rebalancing_estimate": STATION_REBALANCING_ESTIMATE,
    "trip_data_quality": TRIP_DATA_QUALITY,
    "station_daily_coverage": STATION_DAILY_COVERAGE,
    "duplicate_snapshot_report": DUPLICATE_SNAPSHOT_REPORT,
    "late_load_report": LATE_LOAD_REPORT,
    "poll_gap_report": POLL_GAP_REPORT,
    "hourly_lag_features": HOURLY_LAG_FEATURES,
    "rolling_station_features": ROLLING_STATION_FEATURES,
    "trip_target_training": TRIP_TARGET_TRAINING,
    "proxy_vs_trips_error": PROXY_VS_TRIPS_ERROR,
    "forecast_latest_issue": FORECAST_LATEST_ISSUE,
    "shadow_validation": SHADOW_VALIDATION,
    "mart_hourly_by_system": MART_HOURLY_BY_SYSTEM,
    "mart_local_time_training": MART_LOCAL_TIME_TRAINING,
    "endpoint_urls": ENDPOINT_URLS,
    "feed_endpoint_coverage": FEED_ENDPOINT_COVERAGE,
    "ingest_feed_records": INGEST_FEED_RECORDS,
    "bronze_parent_rows": BRONZE_PARENT_ROWS,
    "bronze_schema_infer": BRONZE_SCHEMA_INFER,
    "payload_profile": PAYLOAD_PROFILE,
    "bronze_load_status": BRONZE_LOAD_STATUS,
    "batch_refresh_end_to_end": APPENDED_TRAINING_MART,
    "incremental_gold_refresh": APPENDED_TRAINING_MART,
}
