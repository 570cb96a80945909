"""Reference SQL for the jobs in :mod:`buildmeter.plans.jobs`, written for
DuckDB over views named after the landed tables (``build_records``,
``ci_jobs``, ``listing_docs``, ``detail_docs``).

These state what each job returns in plain SQL, independently of the Spark
plans, and the tests compare the two.  Rounding is computed exactly in
integer arithmetic (half to even), like the Spark side.
"""

from __future__ import annotations

_TIME_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _tenths(n: str, d: str) -> str:
    """Exact ``n / d`` rounded to one decimal, half to even, for n >= 0."""
    n10 = f"(({n}) * 10)"
    q = f"({n10} // ({d}))"
    r = f"({n10} % ({d}))"
    return (
        f"(case when ({d}) > 0 then ({q} + case when 2 * {r} > ({d}) "
        f"or (2 * {r} = ({d}) and {q} % 2 = 1) then 1 else 0 end) / 10.0 end)"
    )


def _ts(c: str) -> str:
    return f"case when regexp_full_match({c}, '{_TIME_RE}') then try_cast({c} as timestamp) end"


STORE_BUILDS_CTE = f"""
sb as (
  select job, number, project, branch, change_id, change_url, result,
         {_ts('start_time')} as start_time, {_ts('end_time')} as end_time,
         duration_sec, slave as node, queue
  from build_records
  qualify row_number() over (partition by job, number order by line_no desc) = 1
)"""

_KNOWN = "result in ('SUCCESS', 'FAILURE', 'ABORTED')"


def _measures(a: str) -> str:
    s, f = f"coalesce({a}.s, 0)", f"coalesce({a}.f, 0)"
    return f"""
  {s}::bigint as success, {f}::bigint as failure, coalesce({a}.ab, 0)::bigint as aborted,
  ({s} + {f})::bigint as total,
  coalesce({_tenths(f'100 * {s}', f'{s} + {f}')}, 0)::double as success_pct,
  coalesce({_tenths(f'100 * {f}', f'{s} + {f}')}, 0)::double as failure_pct,
  coalesce({a}.dmin, 0)::bigint as duration_sec_min,
  coalesce({a}.dmax, 0)::bigint as duration_sec_max,
  coalesce({_tenths(f'{a}.dsum', f'{a}.dcnt')}, 0)::double as duration_sec_avg,
  coalesce({_tenths(f'{a}.ssum', f'60 * {a}.scnt')}, 0)::double as success_duration_min_avg,
  coalesce({_tenths(f'{a}.p90', '600')}, 0)::double as success_duration_min_90th,
  coalesce({_tenths(f'{a}.p50', '600')}, 0)::double as success_duration_min_50th"""


_AGGS = """
    count(*) filter (where result = 'SUCCESS') as s,
    count(*) filter (where result = 'FAILURE') as f,
    count(*) filter (where result = 'ABORTED') as ab,
    min(duration_sec) as dmin, max(duration_sec) as dmax,
    sum(duration_sec) as dsum, count(duration_sec) as dcnt,
    sum(duration_sec) filter (where result = 'SUCCESS') as ssum,
    count(duration_sec) filter (where result = 'SUCCESS') as scnt,
    round(quantile_cont(duration_sec, 0.5) filter (where result = 'SUCCESS') * 10)::bigint as p50,
    round(quantile_cont(duration_sec, 0.9) filter (where result = 'SUCCESS') * 10)::bigint as p90"""


def stats_sql(keys: tuple[str, ...], unit: str, kept_from: str | None, builds_cte: str = STORE_BUILDS_CTE) -> str:
    """Gap-free bucket statistics per ``keys``; buckets start at or after
    ``kept_from`` (the first bucket after the range start), or all of them."""
    kl = "".join(f"{k}, " for k in keys)
    gk = "".join(f"g.{k}, " for k in keys)
    on = "".join(f"g.{k} is not distinct from a.{k} and " for k in keys)
    cut = "" if kept_from is None else f" where bucket >= timestamp '{kept_from}'"
    lo = "lo" if kept_from is None else f"greatest(lo, timestamp '{kept_from}')"
    group = f"group by {', '.join(keys)}" if keys else ""
    return f"""with {builds_cte},
b as (select {kl}date_trunc('{unit}', start_time)::timestamp as bucket, result, duration_sec
      from sb where {_KNOWN} and start_time is not null),
span as (select {kl}min(bucket) as lo, max(bucket) as hi from b {group}),
grid as (select {kl}unnest(generate_series({lo}, hi, interval 1 {unit})) as bucket
         from span where hi >= {lo}),
a as (select {kl}bucket,{_AGGS}
      from b{cut} group by all)
select {gk}g.bucket,{_measures('a')}
from grid g left join a on {on}g.bucket = a.bucket"""


OVERALL_DAILY_STATS_SQL = stats_sql(("job",), "day", "2024-11-04 00:00:00")
OVERALL_HOURLY_STATS_SQL = stats_sql(("job",), "hour", "2024-11-15 13:00:00")
NODE_DAILY_STATS_SQL = stats_sql(("job", "node"), "day", "2024-11-04 00:00:00")
NODE_HOURLY_STATS_SQL = stats_sql(("job", "node"), "hour", "2024-11-15 13:00:00")
QUEUE_DAILY_STATS_SQL = stats_sql(("job", "queue"), "day", "2024-11-04 00:00:00")
PROJECT_DAILY_STATS_SQL = stats_sql(("job", "project"), "day", "2024-11-04 00:00:00")
BRANCH_DAILY_STATS_SQL = stats_sql(("job", "branch"), "day", "2024-11-04 00:00:00")
FLEET_DAILY_STATS_SQL = stats_sql((), "day", "2024-11-04 00:00:00")
FULL_HISTORY_DAILY_STATS_SQL = stats_sql(("job",), "day", None)


def registry_stats_sql(as_of: str, builds_cte: str = STORE_BUILDS_CTE) -> str:
    """Each registered job under its own range and bucket width."""
    return f"""with {builds_cte},
st as (select job, case when range_hours <= 24 then 'hour' else 'day' end as width,
              timestamp '{as_of}' - range_hours * interval 1 hour as rs from ci_jobs),
st2 as (select job, width, case when width = 'hour' then date_trunc('hour', rs) + interval 1 hour
                           else date_trunc('day', rs) + interval 1 day end as kept_from from st),
b as (select sb.job, st2.width, st2.kept_from,
             case when st2.width = 'hour' then date_trunc('hour', start_time)
                  else date_trunc('day', start_time) end::timestamp as bucket, result, duration_sec
      from sb join st2 on sb.job = st2.job where {_KNOWN} and start_time is not null),
span as (select job, any_value(width) as width, greatest(min(bucket), any_value(kept_from)) as lo,
                max(bucket) as hi from b group by job),
grid as (select job, width, unnest(generate_series(lo, hi, case when width = 'hour'
              then interval 1 hour else interval 1 day end)) as bucket from span where hi >= lo),
a as (select job, bucket,{_AGGS} from b where bucket >= kept_from group by all)
select g.job, g.bucket,{_measures('a')}, g.width as bucket_width
from grid g left join a on g.job = a.job and g.bucket = a.bucket"""


REGISTRY_STATS_SQL = registry_stats_sql("2024-11-17 00:00:00")

STORE_BUILDS_SQL = f"with {STORE_BUILDS_CTE} select * from sb"

LATEST_RECORDS_SQL = """
select * exclude (rn, lines), lines from (
  select *, row_number() over w as rn, count(*) over (partition by job, number) as lines
  from build_records window w as (partition by job, number order by line_no desc)
) where rn = 1"""

DUPLICATE_STORE_LINES_SQL = """
with r as (select *, count(*) over (partition by job, number) as n,
                  max(line_no) over (partition by job, number) as win from build_records),
w as (select * from r where line_no = win)
select r.job, r.number, r.line_no, r.result, r.line_no = r.win as wins,
  (r.project is not distinct from w.project and r.branch is not distinct from w.branch
   and r.change_id is not distinct from w.change_id and r.change_url is not distinct from w.change_url
   and r.result is not distinct from w.result and r.start_time is not distinct from w.start_time
   and r.end_time is not distinct from w.end_time and r.duration_sec is not distinct from w.duration_sec
   and r.slave is not distinct from w.slave and r.queue is not distinct from w.queue) as same_as_winner
from r join w on r.job = w.job and r.number = w.number where r.n >= 2"""

OUTCOME_COUNTS_SQL = f"""with {STORE_BUILDS_CTE}
select job, date_trunc('day', start_time)::timestamp as bucket,
  count(*) filter (where result = 'SUCCESS') as success,
  count(*) filter (where result = 'FAILURE') as failure,
  count(*) filter (where result = 'ABORTED') as aborted,
  (count(*) filter (where result = 'SUCCESS') + count(*) filter (where result = 'FAILURE')) as total
from sb where {_KNOWN} and start_time is not null group by all"""

DURATION_EXTREMES_SQL = f"""with {STORE_BUILDS_CTE}
select job, date_trunc('day', start_time)::timestamp as bucket, min(duration_sec) as duration_sec_min,
  max(duration_sec) as duration_sec_max, avg(duration_sec) as duration_sec_avg
from sb where {_KNOWN} and start_time is not null group by all"""

SUCCESS_DURATION_QUANTILES_SQL = f"""with {STORE_BUILDS_CTE},
a as (select job, date_trunc('day', start_time)::timestamp as bucket, count(*) as n, sum(duration_sec) as ssum,
        round(quantile_cont(duration_sec, 0.5) * 10)::bigint as p50,
        round(quantile_cont(duration_sec, 0.9) * 10)::bigint as p90
      from sb where result = 'SUCCESS' and start_time is not null group by all)
select job, bucket, n as successes, {_tenths('ssum', '60 * n')} as success_duration_min_avg,
  {_tenths('p50', '600')} as success_duration_min_50th, {_tenths('p90', '600')} as success_duration_min_90th
from a"""

BUCKET_GRID_SQL = f"""with {STORE_BUILDS_CTE},
b as (select job, date_trunc('day', start_time)::timestamp as bucket from sb
      where {_KNOWN} and start_time is not null),
c as (select job, bucket, count(*) as n from b group by all),
g as (select job, unnest(generate_series(min(bucket), max(bucket), interval 1 day)) as bucket
      from b group by job)
select g.job, g.bucket, coalesce(c.n, 0)::bigint as builds from g left join c using (job, bucket)"""

CLASSIFIED_BUILDS_SQL = f"""with {STORE_BUILDS_CTE}
select job, number, start_time, coalesce(result = 'SUCCESS', false) as success,
  coalesce(result = 'FAILURE', false) as failure, coalesce(result = 'ABORTED', false) as aborted,
  duration_sec, node from sb"""

UNKNOWN_RESULTS_SQL = f"""with {STORE_BUILDS_CTE}
select job, number, result, start_time, node from sb where not coalesce({_KNOWN}, false)"""

UNKNOWN_RESULT_COUNTS_SQL = f"""with {STORE_BUILDS_CTE}
select job, date_trunc('day', start_time)::timestamp as bucket, result, count(*) as builds
from sb where not coalesce({_KNOWN}, false) group by all"""

BUCKETED_BUILDS_SQL = f"""with {STORE_BUILDS_CTE}
select job, number, node, start_time, date_trunc('day', start_time)::timestamp as day_bucket,
  date_trunc('hour', start_time)::timestamp as hour_bucket
from sb where {_KNOWN} and start_time is not null"""

DISTINCT_NODES_SQL = f"""with {STORE_BUILDS_CTE}
select job, node, count(*) as builds from sb group by all"""

_DAILY = OVERALL_DAILY_STATS_SQL
_NODE_DAILY = NODE_DAILY_STATS_SQL

LATEST_SUMMARY_SQL = f"""select job, bucket, success, failure, success_pct, failure_pct from ({_DAILY})
qualify row_number() over (partition by job order by bucket desc) = 1"""

STATUS_SERIES_SQL = f"select job, bucket, success_pct, failure_pct, total from ({_DAILY})"

NODE_FAILURE_SERIES_SQL = f"""select job, node, bucket, failure_pct, total,
  total::varchar || ' total jobs' as total_label from ({_NODE_DAILY})"""

DURATION_SERIES_SQL = f"""select job, bucket, success_duration_min_50th, success_duration_min_90th
from ({_DAILY})"""

NODE_DURATION_SERIES_SQL = f"select job, node, bucket, success_duration_min_90th from ({_NODE_DAILY})"

BUCKET_LABELS_SQL = f"""select job, bucket, strftime(bucket, '%d-%b-%Y') as label,
  strftime(bucket, '%H:%M') as hour_label from ({_DAILY})"""

NODE_FAILURE_TOTALS_SQL = f"""with t as (select job, node, sum(success)::bigint as success,
  sum(failure)::bigint as failure, sum(aborted)::bigint as aborted, sum(total)::bigint as total
  from ({_NODE_DAILY}) group by all)
select *, coalesce({_tenths('100 * failure', 'total')}, 0) as failure_pct from t"""

NODE_HOURLY_FAILURE_TOTALS_SQL = f"""with t as (select job, node, sum(success)::bigint as success,
  sum(failure)::bigint as failure, sum(aborted)::bigint as aborted, sum(total)::bigint as total
  from ({NODE_HOURLY_STATS_SQL}) group by all)
select *, coalesce({_tenths('100 * failure', 'total')}, 0) as failure_pct from t"""

REPORT_SETTINGS_SQL = """
select job, timestamp '2024-11-17 00:00:00' - range_hours * interval 1 hour as range_start,
  case when range_hours <= 24 then 'hour' else 'day' end as bucket_width,
  case when range_hours <= 24 then job || ' for last ' || range_hours || ' hours'
       else job || ' for last ' || (range_hours // 24) || ' days' end as title,
  'Generated at 00:00 on 17-Nov-2024' as generated_label
from ci_jobs"""

# -- documents ----------------------------------------------------------------

_PARSE_DETAILS_CTE = """
d0 as (select detail_id, job, number, fetched_at, payload,
              case when json_valid(payload) then payload end as pj0 from detail_docs),
d1 as (select * exclude (pj0), case when json_type(pj0) = 'OBJECT' then pj0 end as pj from d0),
dp as (select detail_id, job, number, fetched_at, payload, pj is not null as parsed,
  case when json_type(pj, '$.result') = 'VARCHAR' then json_extract_string(pj, '$.result') end as result,
  case when json_type(pj, '$.duration') in ('UBIGINT', 'BIGINT') then json_extract(pj, '$.duration')::bigint end as duration_ms,
  case when json_type(pj, '$.timestamp') in ('UBIGINT', 'BIGINT') then json_extract(pj, '$.timestamp')::bigint end as start_ms,
  case when json_type(pj, '$.builtOn') = 'VARCHAR' then json_extract_string(pj, '$.builtOn') end as built_on,
  case when json_type(pj, '$.building') = 'BOOLEAN' then json_extract(pj, '$.building')::boolean end as building,
  case when json_type(pj, '$.actions') = 'ARRAY' then json_array_length(pj, '$.actions')::int end as actions,
  case when json_type(pj, '$.actions[1].parameters') = 'ARRAY'
       then json_extract(pj, '$.actions[1].parameters[*]') end as params
  from d1),
dd as (select * from dp qualify row_number() over (partition by detail_id) = 1),
dt as (select *,
  list_filter(params, lambda x: x->>'name' = 'ZUUL_PROJECT')[-1]->>'value' as project,
  list_filter(params, lambda x: x->>'name' = 'ZUUL_BRANCH')[-1]->>'value' as branch,
  list_filter(params, lambda x: x->>'name' = 'ZUUL_CHANGE')[-1]->>'value' as change_id,
  list_filter(params, lambda x: x->>'name' = 'ZUUL_PIPELINE')[-1]->>'value' as pipeline
  from dd),
dr as (select *, case when not parsed then 'corrupt'
                      when result is null or duration_ms is null or duration_ms = 0 then 'unfinished'
                      when pipeline is null or pipeline = '' then 'no_queue' end as reason from dt)"""

PARSED_DETAILS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, fetched_at, parsed, result, duration_ms, start_ms, built_on, building, actions
from dd"""

CORRUPT_DETAILS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, fetched_at,
  case when payload is null then 'null payload' else 'malformed' end as reason,
  length(payload)::int as payload_chars
from dd where not parsed"""

BUILD_PARAMETERS_SQL = f"""with {_PARSE_DETAILS_CTE},
e as (select detail_id, unnest(range(len(params))) as pos, params from dd where params is not null)
select detail_id, pos::int as pos, params[pos + 1]->>'name' as name, params[pos + 1]->>'value' as value from e"""

TRIGGER_PARAMETERS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, project, branch, change_id, pipeline from dt where parsed"""

FINISHED_DETAILS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, fetched_at, result, duration_ms from dd
where parsed and result is not null and duration_ms is not null and duration_ms <> 0"""

QUEUE_TRIGGERED_DETAILS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, pipeline from dt where parsed and pipeline is not null and pipeline <> ''"""

REJECTED_BUILDS_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, job, number, fetched_at, reason, result, duration_ms from dr where reason is not null"""

REJECTION_COUNTS_SQL = f"""with {_PARSE_DETAILS_CTE}
select job, reason, count(distinct detail_id) as documents, count(distinct number) as builds
from dr where reason is not null group by all"""

_WALL = "timezone({tz}, to_timestamp({ms} // 1000))"

WALL_CLOCK_TIMES_SQL = f"""with {_PARSE_DETAILS_CTE}
select detail_id, dd.job, j.tz,
  {_WALL.format(tz='j.tz', ms='start_ms')}::timestamp as start_time,
  {_WALL.format(tz='j.tz', ms='(start_ms + duration_ms)')}::timestamp as end_time,
  duration_ms // 1000 as duration_sec
from dd join ci_jobs j on dd.job = j.job where parsed and start_ms is not null"""

NORMALIZED_CTE = f"""{_PARSE_DETAILS_CTE},
adm as (select * from dr where reason is null
        qualify row_number() over (partition by job, number order by fetched_at, detail_id) = 1),
nb as (select adm.job, number, project, branch, change_id, j.review_url || change_id as change_url, result,
         {_WALL.format(tz='j.tz', ms='start_ms')}::timestamp as start_time,
         {_WALL.format(tz='j.tz', ms='(start_ms + duration_ms)')}::timestamp as end_time,
         duration_ms // 1000 as duration_sec, built_on as node, pipeline as queue
       from adm join ci_jobs j on adm.job = j.job)"""

NORMALIZED_BUILDS_SQL = f"with {NORMALIZED_CTE} select * from nb"

_LISTINGS_CTE = """
l0 as (select listing_id, job, fetched_at, case when json_valid(payload) then payload end as pj0 from listing_docs),
l1 as (select *, case when json_type(pj0) = 'OBJECT' then pj0 end as pj from l0),
l2 as (select listing_id, job, fetched_at, json_type(pj, '$.allBuilds') = 'ARRAY' as is_full,
         coalesce(json_type(pj, '$.allBuilds') <> 'ARRAY', true) and json_type(pj, '$.builds') = 'ARRAY' as is_recent,
         case when json_type(pj, '$.allBuilds') = 'ARRAY' then json_extract(pj, '$.allBuilds[*].number')
              when json_type(pj, '$.builds') = 'ARRAY' then json_extract(pj, '$.builds[*].number') end as nums
       from l1 where pj is not null),
ln as (select listing_id, job, fetched_at, is_full, is_recent, unnest(nums) as n from l2),
lb as (select listing_id, job, fetched_at, coalesce(is_full, false) as is_full, coalesce(is_recent, false) as is_recent,
              n::bigint as number from ln where json_type(n) in ('UBIGINT', 'BIGINT')),
listed as (select job, number, min(fetched_at) as first_listed_at from lb group by all)"""

LISTED_BUILDS_SQL = f"with {_LISTINGS_CTE} select * from listed"

FULL_LISTING_BUILDS_SQL = f"""with {_LISTINGS_CTE}
select job, number, count(distinct listing_id) as listings from lb where is_full group by all"""

RECENT_LISTING_BUILDS_SQL = f"""with {_LISTINGS_CTE}
select job, number, count(distinct listing_id) as listings, max(fetched_at) as last_listed_at
from lb where is_recent group by all"""

_NEW_CTE = f"""{_LISTINGS_CTE},
newb as (select job, number from listed
         where not exists (select 1 from build_records r where r.job = listed.job and r.number = listed.number))"""

NEW_BUILDS_SQL = f"with {_NEW_CTE} select * from newb"

PENDING_DETAILS_SQL = f"""with {_NEW_CTE}, {_PARSE_DETAILS_CTE}
select dd.job, dd.number, detail_id, fetched_at, parsed from dd join newb using (job, number)"""

UNFINISHED_BUILDS_SQL = f"""with {_NEW_CTE}, {_PARSE_DETAILS_CTE},
per as (select job, number, count(*) as documents,
          count(*) filter (where parsed and (result is null or duration_ms = 0)) as running,
          max(fetched_at) as last_fetched_at, bool_or(reason is null) as adm
        from dr group by all)
select n.job, n.number, coalesce(p.documents, 0) as documents, coalesce(p.running, 0) as running,
  p.last_fetched_at
from newb n left join per p using (job, number) where not coalesce(p.adm, false)"""

_INCREMENT_CTE = f"""{_NEW_CTE}, {NORMALIZED_CTE},
inc as (select nb.* from nb join newb using (job, number))"""

INGEST_INCREMENT_SQL = f"with {_INCREMENT_CTE} select * from inc"

APPEND_BUILDS_SQL = f"""with {_INCREMENT_CTE}
select job, number, project, branch, change_id, change_url, result,
  strftime(start_time, '%Y-%m-%d %H:%M:%S') as start_time, strftime(end_time, '%Y-%m-%d %H:%M:%S') as end_time,
  duration_sec, node as slave, queue from inc"""

_MERGED_CTE = f"""{_INCREMENT_CTE}, {STORE_BUILDS_CTE},
mb as (select *, 'stored' as source from sb union all select *, 'new' as source from inc)"""

MERGED_BUILDS_SQL = f"with {_MERGED_CTE} select * from mb"

INGEST_SUMMARY_SQL = f"""with {_INCREMENT_CTE}
select j.job, coalesce(s.n, 0)::bigint as stored, coalesce(a.n, 0)::bigint as added, s.n is null as new_job
from ci_jobs j
left join (select job, count(distinct number) as n from build_records group by job) s on j.job = s.job
left join (select job, count(*) as n from inc group by job) a on j.job = a.job"""

REQUEST_PLAN_SQL = f"""with {_NEW_CTE}, {_PARSE_DETAILS_CTE},
per as (select job, number, bool_or(reason is null) as adm from dr group by all),
unf as (select n.job, n.number from newb n left join per p using (job, number) where not coalesce(p.adm, false))
select j.job, 'listing' as kind, null::bigint as number,
  j.server_url || '/job/' || j.job || '/api/json' ||
  case when exists (select 1 from build_records r where r.job = j.job) then '' else '?tree=allBuilds[number]' end as url
from ci_jobs j
union all
select u.job, 'detail', u.number, j.server_url || '/job/' || u.job || '/' || u.number || '/api/json'
from unf u join ci_jobs j on u.job = j.job"""

COLLECT_AND_REPORT_SQL = registry_stats_sql(
    "2024-12-01 00:00:00",
    builds_cte=f"{_INCREMENT_CTE}, {STORE_BUILDS_CTE.replace('sb as (', 'sb_stored as (')},\n"
    "sb as (select * from sb_stored union all select * from inc)",
)

STATS_REFRESH_STREAM_SQL = stats_sql(
    ("job",),
    "day",
    "2024-11-18 00:00:00",
    builds_cte=f"{_INCREMENT_CTE}, {STORE_BUILDS_CTE.replace('sb as (', 'sb_stored as (')},\n"
    "sb as (select * from sb_stored union all select * from inc)",
)

STREAM_NODE_STATS_SQL = stats_sql(
    ("job", "node"),
    "day",
    "2024-11-18 00:00:00",
    builds_cte=f"{_INCREMENT_CTE}, {STORE_BUILDS_CTE.replace('sb as (', 'sb_stored as (')},\n"
    "sb as (select * from sb_stored union all select * from inc)",
)

STREAM_LATEST_SUMMARY_SQL = f"""select job, bucket, success, failure, success_pct, failure_pct
from ({STATS_REFRESH_STREAM_SQL}) qualify row_number() over (partition by job order by bucket desc) = 1"""

INGEST_STREAM_SQL = INGEST_INCREMENT_SQL

STREAM_REJECTED_BUILDS_SQL = f"""with {_NEW_CTE}, {_PARSE_DETAILS_CTE},
firsts as (select job, number, fetched_at as ff, detail_id as fd from dr where reason is null
           qualify row_number() over (partition by job, number order by fetched_at, detail_id) = 1)
select dr.detail_id, dr.job, dr.number, dr.fetched_at, dr.reason
from dr join newb using (job, number) left join firsts using (job, number)
where dr.reason is not null
  and (ff is null or dr.fetched_at < ff or (dr.fetched_at = ff and dr.detail_id < fd))"""

SHARED_NODES_SQL = f"""with {STORE_BUILDS_CTE}, used as (select distinct job, node from sb where node <> ''),
sizes as (select job, count(*) as n from used group by job)
select a.job as job_a, b.job as job_b, a.n as nodes_a, b.n as nodes_b,
  (select count(*) from used x join used y using (node) where x.job = a.job and y.job = b.job) as shared
from sizes a join sizes b on a.job < b.job"""

# -- questions about the history ----------------------------------------------

STUCK_BUILDS_SQL = f"""with {STORE_BUILDS_CTE}, {_PARSE_DETAILS_CTE},
latest as (select *, (epoch_us(fetched_at) - start_ms * 1000) // 1000000 as running_sec from dd where parsed
           qualify row_number() over (partition by job, number order by fetched_at desc, detail_id desc) = 1),
usual as (select job, quantile_cont(duration_sec, 0.9) as usual_sec from sb where result = 'SUCCESS' group by job)
select job, number, built_on as node, make_timestamp(start_ms * 1000) as started_at, fetched_at as last_seen_at,
  running_sec, usual_sec
from latest join usual using (job) where building and running_sec > usual_sec"""

SUSPECT_NODES_SQL = f"""with {STORE_BUILDS_CTE},
rated as (select node, (result = 'FAILURE')::int as failed, avg((result = 'FAILURE')::int) over (partition by job) as rate
          from sb where result in ('SUCCESS', 'FAILURE'))
select node, count(*) as builds, sum(failed)::bigint as failures, sum(rate) as expected_failures,
  case when sum(rate * (1 - rate)) > 0 then round((sum(failed) - sum(rate)) / sqrt(sum(rate * (1 - rate))), 2) else 0 end as deviation
from rated group by node"""

BREAKAGES_SQL = f"""with {STORE_BUILDS_CTE},
r as (select *, count(*) filter (where result = 'SUCCESS') over (partition by job order by number) as spell
      from sb where result in ('SUCCESS', 'FAILURE')),
f as (select job, spell, min(number) as first_number, max(number) as last_number, arg_min(struct_pack(t := start_time), number).t as began_at,
        count(*) as failures, count(distinct node) + max((node is null)::int) as nodes
      from r where result = 'FAILURE' group by all)
select f.job, first_number, last_number, began_at, failures, nodes, s.number as fixed_number, s.end_time as fixed_at
from f left join r s on s.job = f.job and s.spell = f.spell + 1 and s.result = 'SUCCESS'"""

CHANGE_VERDICTS_SQL = f"""with {STORE_BUILDS_CTE},
j as (select change_id, job, count(*) as n, arg_max(result, number) as last, count(distinct result) as outcomes
      from sb where result in ('SUCCESS', 'FAILURE') and change_id is not null group by all)
select change_id, count(*) as jobs, sum(n)::bigint as builds, (sum(n) - count(*))::bigint as rechecks,
  count(*) filter (where last = 'FAILURE') as failing_jobs, count(*) filter (where outcomes = 2) as flipped_jobs,
  count(*) filter (where last = 'FAILURE') = 0 as passed
from j group by change_id"""

_HALVES = [("", "late"), ("_before", "not late")]
RANGE_COMPARISON_SQL = f"""with {STORE_BUILDS_CTE},
b as (select *, start_time >= timestamp '2024-11-04' as late from sb where result in ('SUCCESS', 'FAILURE')
      and start_time >= timestamp '2024-10-21' and start_time < timestamp '2024-11-18'),
c as (select job, {', '.join(f'''count(*) filter (where {half}) as total{s},
        count(*) filter (where {half} and result = 'FAILURE') as f{s},
        (10 * quantile_cont(duration_sec, 0.5) filter (where {half} and result = 'SUCCESS'))::bigint as m{s}''' for s, half in _HALVES)}
      from b group by job),
p as (select job, total, total_before, {', '.join(f'''{_tenths(f'100 * f{s}', f'total{s}')}::double as failure_pct{s},
        {_tenths(f'm{s}', '600')}::double as success_duration_min_50th{s}''' for s, _ in _HALVES)} from c)
select *, round(failure_pct - failure_pct_before, 1) as failure_pct_change,
  round(success_duration_min_50th - success_duration_min_50th_before, 1) as success_duration_min_50th_change from p"""

SERVER_LOAD_SQL = f"""with {_PARSE_DETAILS_CTE},
runs as (select server_url, start_ms as b, start_ms + duration_ms as e from dd join ci_jobs using (job)
         where parsed and result is not null and start_ms is not null and duration_ms > 0
         qualify row_number() over (partition by job, number order by fetched_at, detail_id) = 1),
hours as (select server_url, unnest(range(timestamp '2024-11-17', timestamp '2024-12-01', interval 1 hour)) as hour
          from (select distinct server_url from ci_jobs)),
h as (select *, epoch_ms(hour) as h0, epoch_ms(hour) + 3600000 as h1 from hours),
o as (select h.server_url, hour, greatest(b, h0) as b, least(e, h1) as e, b >= h0 as began
      from h join runs r on r.server_url = h.server_url and b < h1 and e > h0),
n as (select x.server_url, x.hour, x.b, count(*) as running from (select distinct server_url, hour, b from o) x
      join o y on y.server_url = x.server_url and y.hour = x.hour and y.b <= x.b and y.e > x.b group by all),
peaks as (select server_url, hour, max(running) as peak from n group by all),
sums as (select server_url, hour, count(*) filter (where began) as started, sum(e - b) / 3600000.0 as avg_running from o group by all)
select server_url, hour, coalesce(started, 0) as started, coalesce(peak, 0) as peak, coalesce(avg_running, 0)::double as avg_running
from hours left join peaks using (server_url, hour) left join sums using (server_url, hour)"""

_AUDITED = ("project", "branch", "change_id", "change_url", "result", "start_time", "end_time", "duration_sec", "node", "queue")
STORE_AUDIT_SQL = f"""with {STORE_BUILDS_CTE}, {NORMALIZED_CTE},
last as (select job, number, max(line_no) as line_no from build_records group by all)
""" + " union all ".join(
    f"""select job, number, '{c}' as field, line_no, sb.{c}::varchar as stored, nb.{c}::varchar as landed
from sb join nb using (job, number) join last using (job, number) where sb.{c} is distinct from nb.{c}"""
    for c in _AUDITED
)

COLLECTION_GAPS_SQL = f"""with {STORE_BUILDS_CTE}, {NORMALIZED_CTE},
s as (select job, number, start_time, lead(number) over w as after, lead(start_time) over w as stored_after
      from sb window w as (partition by job order by number)),
g as (select job, number + 1 as first_number, after - 1 as last_number, start_time as stored_before, stored_after
      from s where after > number + 1),
listed as ({LISTED_BUILDS_SQL}),
c as (select job, number, 'l' as kind from listed union select job, number, 'd' from detail_docs union select job, number, 'r' from nb)
select g.job, first_number, last_number, last_number - first_number + 1 as missing, count(*) filter (where kind = 'l') as listed,
  count(*) filter (where kind = 'd') as documented, count(*) filter (where kind = 'r') as restorable, stored_before, stored_after
from g left join c on c.job = g.job and c.number between first_number and last_number group by all"""

CHANGE_LEAD_TIMES_SQL = f"""with {_PARSE_DETAILS_CTE},
r as (select dr.*, start_ms + duration_ms as end_ms, coalesce(pipeline = 'gate' and result in ('SUCCESS', 'FAILURE'), false) as gate
      from dr join ci_jobs using (job) where reason is null
      qualify row_number() over (partition by job, number order by fetched_at, detail_id) = 1),
b as (select * from r where change_id is not null and start_ms is not null),
f as (select * from b where gate qualify row_number() over (partition by change_id, job order by number desc) = 1),
p as (select change_id, max(end_ms) as passed, arg_min(job, (-end_ms, job)) as last_job from f
      group by change_id having bool_and(result = 'SUCCESS'))
select change_id, make_timestamp(min(start_ms) * 1000) as started_at, make_timestamp(passed * 1000) as passed_at,
  (passed - min(start_ms)) // 1000 as lead_sec, last_job, count(*) as builds,
  count(*) filter (where gate and result = 'FAILURE') as gate_failures
from b join p using (change_id) group by change_id, passed, last_job"""

REPAIR_PROJECTS_SQL = f"""with {NORMALIZED_CTE},
last as (select * from build_records qualify row_number() over (partition by job, number order by line_no desc) = 1)
select last.* exclude (line_no) replace (nb.project as project) from last join nb using (job, number)
where last.project is distinct from nb.project"""

_ONE_JOB = "where job = 'gate-orbit-integration'"
_ONE_JOB_CTE = (
    f"{_INCREMENT_CTE}, {STORE_BUILDS_CTE.replace('sb as (', 'sb_stored as (')},\n"
    f"sb as (select * from sb_stored {_ONE_JOB} union all select * from inc {_ONE_JOB})"
)
ONE_JOB_REPORT_SQL = f"""
select 'job' as scope, null::varchar as node, * exclude (job), row_number() over (order by bucket) as position
from ({stats_sql(("job",), "day", "2024-11-18 00:00:00", _ONE_JOB_CTE)})
union all by name
select 'node' as scope, * exclude (job), row_number() over (partition by node order by bucket) as position
from ({stats_sql(("job", "node"), "day", "2024-11-18 00:00:00", _ONE_JOB_CTE)})"""

_PARAMETERS_OF_ALL_ACTIONS_CTE = NORMALIZED_CTE.replace(
    "case when json_type(pj, '$.actions[1].parameters') = 'ARRAY'\n"
    "       then json_extract(pj, '$.actions[1].parameters[*]') end",
    "json_extract(pj, '$.actions[*].parameters[*]')",
)
RECOVER_SKIPPED_BUILDS_SQL = f"""
select * from (with {_NEW_CTE}, {_PARAMETERS_OF_ALL_ACTIONS_CTE} select nb.* from nb join newb using (job, number)) r
where not exists (select 1 from ({INGEST_INCREMENT_SQL}) i where i.job = r.job and i.number = r.number)"""
