"""Reference SQL (DuckDB dialect) stating what the batch jobs return.

Each constant is one query over the metering tables registered as views under
their table names. The test suite runs them with DuckDB and compares the
results with the Spark jobs. The SQL uses the same exact-arithmetic rules as
the jobs: means come from exact integer sums and are rounded to two places
with ties to even; ``r2(x)`` is ``round_even(x * 100, 0) / 100``.
"""

from __future__ import annotations


def _r2(x: str) -> str:
    return f"(round_even(({x}) * 100, 0) / 100)"


def _scaled_sum(col: str, units: int) -> str:
    return f"sum(CAST(round(({col}) * {units}.0) AS BIGINT))"


def _exact_mean(col: str, units: int) -> str:
    s = _scaled_sum(col, units)
    return f"(CASE WHEN count({col}) > 0 THEN CAST({s} AS DOUBLE) / (CAST(count({col}) AS DOUBLE) * {units}.0) END)"


def _exact_sum(col: str, units: int) -> str:
    return f"(CAST({_scaled_sum(col, units)} AS DOUBLE) / {units}.0)"


def _ratio_r2(a: str, b: str) -> str:
    """a / b rounded to two places, ties to even, with integer arithmetic (b > 0)."""
    a2 = f"(CAST({a} AS HUGEINT) * 100)"
    b2 = f"CAST({b} AS HUGEINT)"
    r = f"((({a2} % {b2}) + {b2}) % {b2})"
    q = f"(({a2} - {r}) // {b2})"
    bump = f"(CASE WHEN 2 * {r} > {b2} OR (2 * {r} = {b2} AND {q} % 2 <> 0) THEN 1 ELSE 0 END)"
    return f"(CASE WHEN {b2} > 0 THEN CAST({q} + {bump} AS DOUBLE) / 100.0 END)"


def _mean_r2(col: str, units: int) -> str:
    return _ratio_r2(_scaled_sum(col, units), f"count({col}) * {units}")


U, M, D = "gpu_utilization_percent", "memory_used_gb", "duration_seconds"
U_UNITS, M_UNITS, RATIO_UNITS, D_UNITS = 10_000, 25_600, 1_000_000, 1_000

JOB_TYPE = (
    "(CASE WHEN gpu_utilization_percent >= 80 THEN 'Training' "
    "WHEN gpu_utilization_percent >= 20 THEN 'Inference' "
    "WHEN gpu_utilization_percent >= 5 THEN 'Data Processing' ELSE 'Idle' END)"
)

HISTORY = """history AS (
  SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
         duration_seconds, usage_category, memory_efficiency, CAST(NULL AS DOUBLE) AS gpu_efficiency_ratio
  FROM usage_fact_v1
  UNION ALL
  SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
         duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio
  FROM usage_fact
)"""

ENRICHED = f"""{HISTORY},
enriched AS (
  SELECT *, {JOB_TYPE} AS job_type,
         coalesce(isodow(timestamp) <= 5 AND hour(timestamp) BETWEEN 9 AND 18, false) AS is_work_hours,
         CAST(hour(timestamp) AS INTEGER) AS hour_of_day,
         dayname(timestamp) AS day_of_week,
         CASE WHEN gpu_utilization_percent <> 0 THEN memory_used_gb / gpu_utilization_percent * 100 END
           AS memory_per_utilization
  FROM history
)"""

_BASE = f"""{_mean_r2(U, U_UNITS)} AS gpu_utilization_percent_mean,
    {_r2(f"max({U})")} AS gpu_utilization_percent_max,
    {_r2(f"min({U})")} AS gpu_utilization_percent_min,
    {_mean_r2(M, M_UNITS)} AS memory_used_gb_mean,
    {_r2(f"max({M})")} AS memory_used_gb_max,
    {_r2(_exact_sum(M, M_UNITS))} AS memory_used_gb_sum,
    {_r2(_exact_sum(D, D_UNITS))} AS duration_seconds_sum"""

_BUCKETS = {
    "hourly": ("date_trunc('hour', timestamp)", "INTERVAL 1 HOUR", "lo", "hi", "g"),
    "daily": ("CAST(CAST(timestamp AS DATE) AS TIMESTAMP)", "INTERVAL 1 DAY", "lo", "hi", "g"),
    "weekly": ("CAST(CAST(timestamp AS DATE) + CAST(7 - isodow(timestamp) AS INTEGER) AS TIMESTAMP)", "INTERVAL 7 DAY", "lo", "hi", "g"),
    "monthly": (
        "CAST(last_day(CAST(timestamp AS DATE)) AS TIMESTAMP)",
        "INTERVAL 1 MONTH",
        "date_trunc('month', lo)",
        "date_trunc('month', hi)",
        "CAST(last_day(CAST(g AS DATE)) AS TIMESTAMP)",
    ),
}


def _time_sql(interval: str, source: str = "history", work_share: bool = False) -> str:
    bucket, step, lo, hi, label = _BUCKETS[interval]
    share = (
        f",\n    {_ratio_r2('count_if(is_work_hours)', 'count(*)')} AS is_work_hours_mean" if work_share else ""
    )
    share_out = "a.is_work_hours_mean, " if work_share else ""
    return f"""agg_{interval} AS (
  SELECT {bucket} AS time_period,
    {_BASE},
    count(DISTINCT job_id) AS job_id_nunique,
    count(DISTINCT node_id) AS node_id_nunique,
    count(DISTINCT gpu_id) AS gpu_id_nunique{share}
  FROM {source} WHERE timestamp IS NOT NULL GROUP BY 1
),
cal_{interval} AS (
  SELECT {label} AS time_period
  FROM (SELECT min(time_period) AS lo, max(time_period) AS hi FROM agg_{interval}) b,
       LATERAL (SELECT unnest(generate_series({lo}, {hi}, {step})) AS g)
),
out_{interval} AS (
  SELECT c.time_period, a.gpu_utilization_percent_mean, a.gpu_utilization_percent_max,
    a.gpu_utilization_percent_min, a.memory_used_gb_mean, a.memory_used_gb_max,
    coalesce(a.memory_used_gb_sum, 0) AS memory_used_gb_sum,
    coalesce(a.duration_seconds_sum, 0) AS duration_seconds_sum,
    coalesce(a.job_id_nunique, 0) AS job_id_nunique, coalesce(a.node_id_nunique, 0) AS node_id_nunique,
    coalesce(a.gpu_id_nunique, 0) AS gpu_id_nunique, {share_out}
    coalesce(a.duration_seconds_sum, 0) / 3600.0 AS gpu_hours,
    a.duration_seconds_sum / 3600.0 * (a.gpu_utilization_percent_mean / 100.0) AS effective_gpu_hours
  FROM cal_{interval} c LEFT JOIN agg_{interval} a USING (time_period)
)"""


HOURLY_USAGE_SQL = f"WITH {HISTORY},\n{_time_sql('hourly')}\nSELECT * FROM out_hourly"
DAILY_USAGE_SQL = f"WITH {HISTORY},\n{_time_sql('daily')}\nSELECT * FROM out_daily"
WEEKLY_USAGE_SQL = f"WITH {HISTORY},\n{_time_sql('weekly')}\nSELECT * FROM out_weekly"
MONTHLY_USAGE_SQL = f"WITH {HISTORY},\n{_time_sql('monthly')}\nSELECT * FROM out_monthly"

TIME_USAGE_ENRICHED_SQL = f"""WITH {ENRICHED},
{_time_sql('hourly', 'enriched', True)},
{_time_sql('daily', 'enriched', True)}
SELECT 'hourly' AS interval, * FROM out_hourly
UNION ALL
SELECT 'daily' AS interval, * FROM out_daily"""

WORK_HOUR_BUCKETS_SQL = f"""WITH {ENRICHED},
{_time_sql('hourly', 'enriched', True)}
SELECT time_period, gpu_utilization_percent_mean, is_work_hours_mean FROM out_hourly
WHERE is_work_hours_mean > 0.5"""


def _entity_sql(keys: str, distinct: list[str], source: str = "history", enriched: bool = False,
                work_share: bool = False) -> str:
    counts = ",\n    ".join(f"count(DISTINCT {c}) AS {c}_nunique" for c in distinct)
    extra = ""
    if enriched:
        extra += f",\n    {_r2('avg(memory_per_utilization)')} AS memory_per_utilization_mean"
        extra += ",\n    coalesce(first(job_type ORDER BY type_rows DESC, job_type), 'Unknown') AS job_type"
    if work_share:
        extra += f",\n    {_ratio_r2('count_if(is_work_hours)', 'count(*)')} AS is_work_hours_mean"
    rows = source
    if enriched:
        rows = f"(SELECT *, count(*) OVER (PARTITION BY {keys}, job_type) AS type_rows FROM {source})"
    return f"""SELECT {keys},
    {_BASE},
    {counts},
    {_mean_r2('gpu_efficiency_ratio', RATIO_UNITS)} AS gpu_efficiency_ratio_mean{extra},
    {_r2(_exact_sum(D, D_UNITS))} / 3600.0 AS gpu_hours,
    {_r2(_exact_sum(D, D_UNITS))} / 3600.0 * ({_mean_r2(U, U_UNITS)} / 100.0) AS effective_gpu_hours,
    {_r2(_exact_sum(M, M_UNITS))} * ({_r2(_exact_sum(D, D_UNITS))} / 3600.0) AS memory_hours,
    sum({M} * {D}) / 3600.0 AS memory_gb_hours
  FROM {rows} t GROUP BY {keys}"""


NODE_USAGE_SQL = f"WITH {HISTORY}\n{_entity_sql('node_id', ['job_id', 'gpu_id'])}"
JOB_USAGE_SQL = f"WITH {HISTORY}\n{_entity_sql('job_id', ['node_id', 'gpu_id'])}"
GPU_DEVICE_USAGE_SQL = f"WITH {HISTORY}\n{_entity_sql('node_id, gpu_id', ['job_id'])}"
NODE_USAGE_ENRICHED_SQL = f"WITH {ENRICHED}\n{_entity_sql('node_id', ['job_id', 'gpu_id'], 'enriched', True)}"
JOB_USAGE_ENRICHED_SQL = f"WITH {ENRICHED}\n{_entity_sql('job_id', ['node_id', 'gpu_id'], 'enriched', True, True)}"

DOMINANT = """dominant AS (
  SELECT job_id, first(job_type ORDER BY n DESC, job_type) AS job_type
  FROM (SELECT job_id, job_type, count(*) AS n FROM enriched GROUP BY 1, 2) GROUP BY 1
)"""

DOMINANT_JOB_TYPE_SQL = f"WITH {ENRICHED},\n{DOMINANT}\nSELECT * FROM dominant"

BILLS = f"""bills AS (
  SELECT job_id, duration_seconds, gpu_utilization_percent, memory_used_gb, gpu_id, gpu_hours,
    effective_gpu_hours,
    {_r2('effective_gpu_hours * 2.5')} AS gpu_cost,
    memory_overage_gb,
    {_r2('memory_overage_gb * 0.1 * gpu_hours')} AS memory_overage_cost,
    {_r2('effective_gpu_hours * 2.5 + memory_overage_gb * 0.1 * gpu_hours')} AS subtotal,
    {_r2('(effective_gpu_hours * 2.5 + memory_overage_gb * 0.1 * gpu_hours) * 0.05')} AS cluster_overhead,
    {_r2('(effective_gpu_hours * 2.5 + memory_overage_gb * 0.1 * gpu_hours) + (effective_gpu_hours * 2.5 + memory_overage_gb * 0.1 * gpu_hours) * 0.05')} AS total_cost,
    'demo_user' AS user_id
  FROM (
    SELECT *, duration_seconds / 3600.0 AS gpu_hours,
      duration_seconds / 3600.0 * (gpu_utilization_percent / 100.0) AS effective_gpu_hours,
      CASE WHEN memory_used_gb IS NOT NULL THEN greatest(memory_used_gb - 16.0, 0.0) END AS memory_overage_gb
    FROM (
      SELECT job_id, {_exact_sum(D, D_UNITS)} AS duration_seconds,
        {_exact_mean(U, U_UNITS)} AS gpu_utilization_percent,
        {_exact_mean(M, M_UNITS)} AS memory_used_gb,
        count(DISTINCT gpu_id) AS gpu_id
      FROM history GROUP BY job_id
    )
  )
)"""

JOB_BILLING_SQL = f"WITH {HISTORY},\n{BILLS}\nSELECT * FROM bills"

JOB_BILLING_ENRICHED_SQL = f"""WITH {ENRICHED},
{BILLS},
{DOMINANT}
SELECT b.*, d.job_type FROM bills b JOIN dominant d USING (job_id)"""

BILLING_USER_MAPPING_SQL = f"""WITH {HISTORY},
{BILLS}
SELECT b.job_id,
  CASE WHEN (SELECT count(*) FROM job_submissions) = 0 THEN 'demo_user'
       ELSE coalesce(s.user_id, 'unknown') END AS user_id
FROM bills b LEFT JOIN job_submissions s ON CAST(s.job_id AS VARCHAR) = b.job_id"""

COST_BY_USER_SQL = f"""WITH {HISTORY},
{BILLS},
owners AS (
  SELECT b.*, CASE WHEN (SELECT count(*) FROM job_submissions) = 0 THEN 'demo_user'
       ELSE coalesce(s.user_id, 'unknown') END AS owner
  FROM bills b LEFT JOIN job_submissions s ON CAST(s.job_id AS VARCHAR) = b.job_id
)
SELECT owner AS user_id, count(*) AS jobs, sum(gpu_hours) AS gpu_hours,
  sum(effective_gpu_hours) AS effective_gpu_hours, {_exact_sum('total_cost', 100)} AS total_cost
FROM owners GROUP BY owner"""

COST_BY_JOB_TYPE_SQL = f"""WITH {ENRICHED},
{BILLS},
{DOMINANT},
typed AS (SELECT b.total_cost, d.job_type FROM bills b JOIN dominant d USING (job_id)),
grand AS (SELECT {_exact_sum('total_cost', 100)} AS g FROM typed)
SELECT job_type, count(*) AS jobs, coalesce({_exact_sum('total_cost', 100)}, 0.0) AS total_cost,
  CASE WHEN (SELECT g FROM grand) <> 0
       THEN 100.0 * coalesce({_exact_sum('total_cost', 100)}, 0.0) / (SELECT g FROM grand) END AS share_percent
FROM typed GROUP BY job_type"""

COST_VS_UTILIZATION_SQL = f"""WITH {ENRICHED},
{BILLS},
{DOMINANT}
SELECT b.job_id, b.gpu_utilization_percent, b.total_cost, b.gpu_hours, b.memory_used_gb, d.job_type
FROM bills b JOIN dominant d USING (job_id)"""

KPI_HEADLINE_SQL = f"""WITH {HISTORY},
{BILLS}
SELECT coalesce({_exact_sum(D, D_UNITS)}, 0.0) / 3600.0 AS total_gpu_hours,
  {_exact_mean(U, U_UNITS)} AS avg_utilization,
  {_exact_mean(U, U_UNITS)} - 50.0 AS utilization_delta,
  (SELECT coalesce({_exact_sum('total_cost', 100)}, 0.0) FROM bills) AS total_cost,
  count(DISTINCT job_id) AS active_jobs
FROM history"""

PERSISTENCE = f"""persistence AS (
  SELECT h.job_id, min(timestamp) AS timestamp_min, max(timestamp) AS timestamp_max,
    {_mean_r2(U, U_UNITS)} AS gpu_utilization_percent_mean,
    {_mean_r2(M, M_UNITS)} AS memory_used_gb_mean,
    any_value(d.job_type) AS job_type,
    count(DISTINCT node_id) AS node_id_nunique,
    count(DISTINCT gpu_id) AS gpu_id_nunique,
    CAST(date_diff('microsecond', min(timestamp), max(timestamp)) AS DOUBLE) / 3.6e9 AS duration_hours
  FROM enriched h JOIN dominant d USING (job_id) GROUP BY h.job_id
)"""

JOB_PERSISTENCE_SQL = f"WITH {ENRICHED},\n{DOMINANT},\n{PERSISTENCE}\nSELECT * FROM persistence"

KPI_PATTERNS_SQL = f"""WITH {ENRICHED},
{DOMINANT},
{PERSISTENCE}
SELECT {_exact_mean(f'CASE WHEN is_work_hours THEN {U} END', U_UNITS)} AS work_hours_utilization,
  CASE WHEN count(*) > 0 THEN 100.0 * count_if(job_type = 'Training') / count(*) END AS training_percent,
  avg(memory_per_utilization) AS avg_memory_per_utilization,
  (SELECT avg(duration_hours) FROM persistence) AS avg_job_duration_hours
FROM enriched"""

TOP_JOBS_SQL = f"""WITH {ENRICHED},
{DOMINANT},
ranked AS (
  SELECT job_id, {_r2(_exact_sum(D, D_UNITS))} / 3600.0 AS gpu_hours FROM history GROUP BY job_id
)
SELECT CAST(row_number() OVER (ORDER BY gpu_hours DESC, TRY_CAST(job_id AS BIGINT), job_id) AS INTEGER) AS rank,
  job_id, gpu_hours, d.job_type
FROM ranked JOIN dominant d USING (job_id)
ORDER BY gpu_hours DESC, TRY_CAST(job_id AS BIGINT), job_id LIMIT 10"""

JOB_TYPE_DISTRIBUTION_SQL = f"""WITH {ENRICHED}
SELECT job_type, count(*) AS samples, 100.0 * count(*) / sum(count(*)) OVER () AS share_percent
FROM enriched GROUP BY job_type"""

JOB_TYPE_PERFORMANCE_SQL = f"""WITH {ENRICHED}
SELECT job_type, {_mean_r2(U, U_UNITS)} AS gpu_utilization_percent, {_mean_r2(M, M_UNITS)} AS memory_used_gb,
  {_r2('avg(memory_per_utilization)')} AS memory_per_utilization
FROM enriched GROUP BY job_type"""

WORK_VS_OFF_HOURS_SQL = f"""WITH {ENRICHED}
SELECT is_work_hours, {_mean_r2(U, U_UNITS)} AS gpu_utilization_percent, count(DISTINCT job_id) AS job_id
FROM enriched GROUP BY is_work_hours"""

HOUR_OF_DAY_PROFILE_SQL = f"""WITH {ENRICHED}
SELECT hour_of_day, {_mean_r2(U, U_UNITS)} AS gpu_utilization_percent, count(DISTINCT job_id) AS job_id
FROM enriched WHERE timestamp IS NOT NULL GROUP BY hour_of_day"""

MEMORY_VS_UTILIZATION_SQL = f"""WITH {ENRICHED}
SELECT job_type, CAST(floor({U} / 5.0) * 5 AS INTEGER) AS utilization_bin,
  CAST(floor({M}) AS INTEGER) AS memory_bin, count(*) AS samples
FROM enriched WHERE {U} IS NOT NULL AND {M} IS NOT NULL GROUP BY 1, 2, 3"""

FILTER_OPTIONS_SQL = f"""WITH {ENRICHED}
SELECT 'first_date' AS dimension, strftime(min(timestamp), '%Y-%m-%d') AS value FROM enriched HAVING min(timestamp) IS NOT NULL
UNION ALL
SELECT 'last_date', strftime(max(timestamp), '%Y-%m-%d') FROM enriched HAVING max(timestamp) IS NOT NULL
UNION ALL
SELECT DISTINCT 'job_type', job_type FROM enriched
UNION ALL
SELECT DISTINCT 'node_id', node_id FROM enriched WHERE node_id IS NOT NULL"""

FILTER_FACT_SQL = f"""WITH {ENRICHED}
SELECT * FROM enriched
WHERE CAST(timestamp AS DATE) BETWEEN DATE '2026-10-05' AND DATE '2026-10-18'
  AND job_type IN ('Training', 'Inference')"""

ENRICH_FACT_SQL = f"WITH {ENRICHED}\nSELECT * FROM enriched"
EVOLVE_SCHEMA_SQL = f"WITH {HISTORY}\nSELECT * FROM history"
DEDUPE_FACT_SQL = f"WITH {HISTORY}\nSELECT DISTINCT * FROM history"
SCAN_FACT_TABLE_SQL = """SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb,
  memory_total_gb, duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio FROM usage_fact"""

NODE_HOURLY_USAGE_SQL = f"""WITH {HISTORY}
SELECT node_id, date_trunc('hour', timestamp) AS time_period, count(*) AS samples,
  {_mean_r2(U, U_UNITS)} AS gpu_utilization_percent_mean, max({M}) AS memory_used_gb_max,
  count(DISTINCT job_id) AS job_id_nunique, count(DISTINCT gpu_id) AS gpu_id_nunique,
  {_exact_sum(D, D_UNITS)} / 3600.0 AS gpu_hours,
  {_exact_sum(D, D_UNITS)} / 3600.0 * {_mean_r2(U, U_UNITS)} / 100.0 AS effective_gpu_hours
FROM history WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

IDLE_GPU_HOURS_SQL = f"""WITH {HISTORY}
SELECT node_id, CAST(timestamp AS DATE) AS day, sum({D}) / 3600.0 AS gpu_hours,
  coalesce(sum(CASE WHEN job_id = '0' THEN {D} END), 0.0) / 3600.0 AS idle_gpu_hours,
  CASE WHEN sum({D}) <> 0 THEN 100.0 * (coalesce(sum(CASE WHEN job_id = '0' THEN {D} END), 0.0) / 3600.0)
       / (sum({D}) / 3600.0) END AS idle_percent
FROM history WHERE timestamp IS NOT NULL GROUP BY 1, 2"""

DECLARED_VS_OBSERVED_TYPE_SQL = f"""WITH {ENRICHED},
{DOMINANT}
SELECT coalesce(s.workload, 'unknown') AS declared_workload, d.job_type AS observed_job_type, count(*) AS jobs
FROM dominant d LEFT JOIN job_submissions s ON CAST(s.job_id AS VARCHAR) = d.job_id
WHERE d.job_id <> '0' GROUP BY 1, 2"""

# -- landing lines -------------------------------------------------------------------------

_EPOCH_RE = r"^[0-9]+(\.[0-9]+)?$"
_ISO_RE = (
    r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
)


def _parse(col: str) -> str:
    s = f"trim({col})"

    def g(i: int) -> str:
        return f"regexp_extract({s}, '{_ISO_RE}', {i})"

    frac = f"substr(regexp_replace({g(7)}, '^\\.', '') || '000000', 1, 6)"
    wall = (
        f"try_strptime({g(1)} || '-' || {g(2)} || '-' || {g(3)} || ' ' || {g(4)} || ':' || {g(5)} || ':' || {g(6)}"
        f" || '.' || {frac}, '%Y-%m-%d %H:%M:%S.%f')"
    )
    zone = g(8)
    digits = f"regexp_replace({zone}, '[+:-]', '', 'g')"
    offset = (
        f"(CASE WHEN {zone} IN ('', 'Z') THEN 0 ELSE (CAST(substr({digits}, 1, 2) AS INTEGER) * 60 + "
        f"CAST(substr({digits}, 3, 2) AS INTEGER)) * (CASE WHEN substr({zone}, 1, 1) = '-' THEN -1 ELSE 1 END) END)"
    )
    ms = f"TRY_CAST(regexp_extract({s}, '^([0-9]+)', 1) AS BIGINT)"
    return (
        f"(CASE WHEN regexp_matches({s}, '{_EPOCH_RE}') AND {ms} BETWEEN -62135596800000 AND 253402300799999 "
        f"THEN make_timestamp({ms} * 1000) "
        f"WHEN regexp_matches({s}, '{_ISO_RE}') AND {wall} IS NOT NULL "
        f"THEN CAST({wall} AS TIMESTAMP) - to_minutes({offset}) END)"
    )


PARSED = f"parse({_parse('timestamp')})"

LANDING = f"""landing AS (
  SELECT file_name, timestamp AS raw_timestamp, {_parse('timestamp')} AS ts,
    CAST(node_id AS VARCHAR) AS node_id, CAST(gpu_id AS VARCHAR) AS gpu_id, CAST(job_id AS VARCHAR) AS job_id,
    usage_percent, memory_mb
  FROM gpu_telemetry
)"""

FACT_FORM = """SELECT ts AS timestamp, node_id, gpu_id, job_id, usage_percent AS gpu_utilization_percent,
    memory_mb / 1024.0 AS memory_used_gb, 24.0 AS memory_total_gb, 60.0 AS duration_seconds,
    CASE WHEN usage_percent < 20 THEN 'low' WHEN usage_percent < 80 THEN 'medium' ELSE 'high' END AS usage_category,
    memory_mb / 1024.0 / 24.0 AS memory_efficiency, usage_percent / 100.0 AS gpu_efficiency_ratio, file_name
  FROM landing"""

SCAN_RAW_CSV_SQL = """SELECT file_name, timestamp, CAST(node_id AS VARCHAR) AS node_id, CAST(gpu_id AS VARCHAR) AS gpu_id,
  usage_percent, memory_mb, CAST(job_id AS VARCHAR) AS job_id FROM gpu_telemetry"""

PARSE_TIMESTAMP_SQL = f"WITH {LANDING}\nSELECT file_name, raw_timestamp, ts AS timestamp FROM landing"

BUILD_FACT_SQL = f"WITH {LANDING}\n{FACT_FORM}"

UNPROCESSED_FILES_SQL = """SELECT DISTINCT file_name FROM gpu_telemetry
WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)"""

INGEST_BATCH_SQL = f"""WITH {LANDING}
{FACT_FORM}
WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)"""

NODES_DIM_SQL = """SELECT DISTINCT CAST(node_id AS VARCHAR) AS node_id, 'Node-' || CAST(node_id AS VARCHAR) AS node_name,
  'Cluster-1' AS cluster FROM gpu_telemetry"""

VALIDATE_FACT_SQL = f"""WITH {LANDING},
fact AS ({FACT_FORM}),
flags AS (
  SELECT timestamp IS NULL AS missing_timestamp,
    gpu_utilization_percent IS NULL AS missing_utilization,
    memory_used_gb IS NULL AS missing_memory,
    coalesce(gpu_utilization_percent < 0 OR gpu_utilization_percent > 100, false) AS utilization_out_of_range,
    coalesce(memory_used_gb < 0 OR memory_used_gb > 24.0, false) AS memory_out_of_range
  FROM fact
)
SELECT 'missing_timestamp' AS rule, count_if(missing_timestamp) AS rows FROM flags
UNION ALL SELECT 'missing_utilization', count_if(missing_utilization) FROM flags
UNION ALL SELECT 'missing_memory', count_if(missing_memory) FROM flags
UNION ALL SELECT 'utilization_out_of_range', count_if(utilization_out_of_range) FROM flags
UNION ALL SELECT 'memory_out_of_range', count_if(memory_out_of_range) FROM flags
UNION ALL SELECT 'valid', count_if(NOT (missing_timestamp OR missing_utilization OR missing_memory
  OR utilization_out_of_range OR memory_out_of_range)) FROM flags"""

RAW_BATCH_SUMMARY_SQL = f"""WITH {LANDING}
SELECT file_name, count(*) AS records, {_exact_mean('usage_percent', U_UNITS)} AS avg_utilization,
  count(DISTINCT CASE WHEN job_id <> '0' THEN job_id END) AS active_jobs,
  min(ts) AS first_timestamp, max(ts) AS last_timestamp
FROM landing GROUP BY file_name"""

LATE_SAMPLE_REPORT_SQL = f"""WITH {LANDING},
files AS (
  SELECT *, date_trunc('hour', try_strptime(
      regexp_extract(file_name, '_([0-9]{{8}})_([0-9]{{6}})( \\([0-9]+\\))?\\.csv$', 1) ||
      regexp_extract(file_name, '_([0-9]{{8}})_([0-9]{{6}})( \\([0-9]+\\))?\\.csv$', 2), '%Y%m%d%H%M%S'))
      - INTERVAL 1 HOUR AS covered_hour
  FROM landing
)
SELECT file_name, CAST(any_value(covered_hour) AS TIMESTAMP) AS covered_hour, count(*) AS lines,
  count(CASE WHEN ts IS NULL THEN 1 END) AS unparsed_lines, count(CASE WHEN ts < covered_hour THEN 1 END) AS late_lines,
  min(ts) AS earliest_timestamp, max(ts) AS latest_timestamp
FROM files GROUP BY file_name"""

INGESTION_LEDGER_COUNTS_SQL = """SELECT file_name, count(*) AS records_ingested FROM gpu_telemetry
WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)
GROUP BY file_name"""

STREAMING_JOB_BILLING_SQL = f"""WITH {LANDING},
history AS ({FACT_FORM}),
{BILLS}
SELECT * FROM bills"""

STREAMING_HOURLY_USAGE_SQL = f"""WITH {LANDING},
history AS ({FACT_FORM})
SELECT date_trunc('hour', timestamp) AS time_period, {_BASE},
  {_r2(_exact_sum(D, D_UNITS))} / 3600.0 AS gpu_hours,
  {_r2(_exact_sum(D, D_UNITS))} / 3600.0 * ({_mean_r2(U, U_UNITS)} / 100.0) AS effective_gpu_hours
FROM history WHERE timestamp IS NOT NULL GROUP BY 1"""

INCREMENTAL_BILLING_REFRESH_SQL = f"""WITH {LANDING},
new_rows AS (
  SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
    duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio
  FROM ({FACT_FORM}) WHERE file_name NOT IN (SELECT file_name FROM ingest_ledger WHERE file_name IS NOT NULL)
),
history AS (
  SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
         duration_seconds, usage_category, memory_efficiency, CAST(NULL AS DOUBLE) AS gpu_efficiency_ratio
  FROM usage_fact_v1
  UNION ALL
  SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
         duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio
  FROM usage_fact
  UNION ALL
  SELECT * FROM new_rows
),
{BILLS}
SELECT * FROM bills"""


def _box_sql(source_cte: str, source: str, group: str, value: str, count_name: str) -> str:
    return f"""WITH {source_cte},
vals AS (SELECT {group} AS g, {value} AS v FROM {source} WHERE {value} IS NOT NULL),
q AS (
  SELECT g, count(*) AS n, min(v) AS mn, max(v) AS mx, quantile_cont(v, 0.25) AS q1,
    quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3
  FROM vals GROUP BY g
)
SELECT q.g AS {group}, q.n AS {count_name}, q.mn AS min, q.q1, q.med AS median, q.q3, q.mx AS max,
  min(CASE WHEN v >= q1 - 1.5 * (q3 - q1) THEN v END) AS lower_whisker,
  max(CASE WHEN v <= q3 + 1.5 * (q3 - q1) THEN v END) AS upper_whisker,
  count(CASE WHEN v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1) THEN 1 END) AS outliers
FROM q JOIN vals USING (g)
GROUP BY q.g, q.n, q.mn, q.q1, q.med, q.q3, q.mx"""


JOB_DURATION_BOX_SQL = _box_sql(f"{ENRICHED},\n{DOMINANT},\n{PERSISTENCE}", "persistence", "job_type", "duration_hours", "jobs")
MEMORY_PER_UTILIZATION_BOX_SQL = _box_sql(ENRICHED, "enriched", "job_type", "memory_per_utilization", "samples")

JOB_DURATION_HISTOGRAM_SQL = f"""WITH {ENRICHED},
{DOMINANT},
{PERSISTENCE},
spans AS (SELECT duration_hours AS x, job_type FROM persistence WHERE duration_hours IS NOT NULL),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20.0 AS w FROM spans),
binned AS (
  SELECT CASE WHEN hi = lo THEN 1 ELSE least(CAST(1 + floor((x - lo) / w) AS INTEGER), 20) END AS bin, job_type, lo, hi, w
  FROM spans, b
)
SELECT bin, CASE WHEN hi = lo THEN lo ELSE lo + (bin - 1) * w END AS bin_start,
  CASE WHEN hi = lo THEN lo ELSE lo + bin * w END AS bin_end, job_type, count(*) AS jobs
FROM binned GROUP BY bin, job_type, lo, hi, w"""


NORMALIZE_UNITS_SQL = f"""WITH {LANDING}
SELECT file_name, gpu_utilization_percent, memory_used_gb, memory_total_gb, duration_seconds FROM ({FACT_FORM})"""
CAST_IDS_SQL = f"""WITH {LANDING}
SELECT file_name, node_id, gpu_id, job_id FROM ({FACT_FORM})"""
USAGE_CATEGORY_SQL = f"""WITH {LANDING}
SELECT file_name, gpu_utilization_percent, usage_category FROM ({FACT_FORM})"""
EFFICIENCY_RATIOS_SQL = f"""WITH {LANDING}
SELECT file_name, memory_used_gb, memory_efficiency, gpu_utilization_percent, gpu_efficiency_ratio FROM ({FACT_FORM})"""
CLASSIFY_JOB_TYPE_SQL = f"WITH {ENRICHED}\nSELECT job_id, timestamp, gpu_utilization_percent, job_type FROM enriched"
WORK_HOURS_FLAG_SQL = f"WITH {ENRICHED}\nSELECT job_id, timestamp, is_work_hours FROM enriched"
CALENDAR_PARTS_SQL = f"WITH {ENRICHED}\nSELECT job_id, timestamp, hour_of_day, day_of_week FROM enriched"
MEMORY_PER_UTILIZATION_SQL = f"""WITH {ENRICHED}
SELECT job_id, timestamp, memory_used_gb, gpu_utilization_percent, memory_per_utilization FROM enriched"""
GAP_FILL_SQL = f"""WITH {HISTORY},
agg AS (SELECT date_trunc('hour', timestamp) AS time_period, count(*) AS samples FROM history
        WHERE timestamp IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(time_period), max(time_period), INTERVAL 1 HOUR)) AS time_period FROM agg)
SELECT c.time_period, coalesce(a.samples, 0) AS samples FROM cal c LEFT JOIN agg a USING (time_period)"""

COST_BY_NODE_SQL = f"""WITH {HISTORY},
{BILLS},
per_node AS (SELECT job_id, node_id, {_scaled_sum(D, D_UNITS)} AS d FROM history GROUP BY 1, 2),
job_total AS (SELECT job_id, sum(d) AS dj FROM per_node GROUP BY 1)
SELECT node_id, count(*) AS jobs, CAST(sum(d) AS DOUBLE) / ({D_UNITS} * 3600.0) AS gpu_hours,
  sum(CASE WHEN dj > 0 THEN b.total_cost * (CAST(d AS DOUBLE) / CAST(dj AS DOUBLE)) END) AS allocated_cost
FROM per_node JOIN job_total USING (job_id) JOIN bills b USING (job_id)
GROUP BY node_id"""

LOW_UTILIZATION_JOBS_SQL = f"""WITH {HISTORY}
SELECT job_id, {_exact_sum(D, D_UNITS)} / 3600.0 AS gpu_hours,
  coalesce({_exact_sum(f'CASE WHEN {U} IS NULL OR {U} < 5.0 THEN {D} END', D_UNITS)}, 0.0) / 3600.0
    AS low_utilization_gpu_hours,
  CASE WHEN {_exact_sum(D, D_UNITS)} <> 0 THEN 100.0 * (coalesce({_exact_sum(f'CASE WHEN {U} IS NULL OR {U} < 5.0 THEN {D} END', D_UNITS)}, 0.0) / 3600.0)
    / ({_exact_sum(D, D_UNITS)} / 3600.0) END AS low_utilization_percent
FROM history WHERE job_id <> '0' GROUP BY job_id"""

COST_BY_NODE_DAY_SQL = f"""WITH {HISTORY},
{BILLS},
per_place AS (SELECT job_id, node_id, CAST(timestamp AS DATE) AS day, {_scaled_sum(D, D_UNITS)} AS d
              FROM history GROUP BY 1, 2, 3),
job_total AS (SELECT job_id, sum(d) AS dj FROM per_place GROUP BY 1)
SELECT node_id, day, count(*) AS jobs, CAST(sum(d) AS DOUBLE) / ({D_UNITS} * 3600.0) AS gpu_hours,
  sum(CASE WHEN dj > 0 THEN b.total_cost * (CAST(d AS DOUBLE) / CAST(dj AS DOUBLE)) END) AS allocated_cost
FROM per_place JOIN job_total USING (job_id) JOIN bills b USING (job_id)
GROUP BY node_id, day"""

QUARANTINE_STREAM_SQL = f"""WITH {LANDING},
checked AS (
  SELECT *, list_sort(list_filter([
      CASE WHEN ts IS NULL THEN 'missing_timestamp' END,
      CASE WHEN usage_percent IS NULL THEN 'missing_utilization' END,
      CASE WHEN memory_mb IS NULL THEN 'missing_memory' END,
      CASE WHEN usage_percent < 0 OR usage_percent > 100 THEN 'utilization_out_of_range' END,
      CASE WHEN memory_mb / 1024.0 < 0 OR memory_mb / 1024.0 > 24.0 THEN 'memory_out_of_range' END
    ], lambda x: x IS NOT NULL)) AS failed_rules
  FROM landing
)
SELECT file_name, raw_timestamp, node_id, gpu_id, job_id, usage_percent, memory_mb, failed_rules
FROM checked WHERE len(failed_rules) > 0"""

_PROFILED = ("gpu_telemetry", "usage_fact", "usage_fact_v1", "ingest_ledger", "node_dim", "job_dim", "job_submissions")

TABLE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count,
  (SELECT list(column_name ORDER BY ordinal_position) FROM information_schema.columns
   WHERE table_name = '{t}') AS columns"""
    for t in _PROFILED
)

_RUN_COUNTS = f"""{HISTORY},
{BILLS},
span AS (SELECT min(timestamp) AS lo, max(timestamp) AS hi FROM history),
counts AS (
  SELECT 'hourly_usage' AS result_name,
    coalesce((SELECT CAST(date_diff('hour', date_trunc('hour', lo), date_trunc('hour', hi)) + 1 AS BIGINT) FROM span), 0)
      AS records
  UNION ALL SELECT 'daily_usage',
    coalesce((SELECT CAST(date_diff('day', CAST(lo AS DATE), CAST(hi AS DATE)) + 1 AS BIGINT) FROM span), 0)
  UNION ALL SELECT 'node_usage', (SELECT count(DISTINCT node_id) FROM history)
  UNION ALL SELECT 'job_usage', (SELECT count(DISTINCT job_id) FROM history)
  UNION ALL SELECT 'billing', (SELECT count(*) FROM bills)
)"""

AGGREGATION_RUN_SQL = f"""WITH {_RUN_COUNTS}
SELECT result_name, records,
  CASE WHEN result_name = 'billing' THEN (SELECT {_exact_sum('total_cost', 100)} FROM bills) END AS total_cost
FROM counts"""

EXPORT_CSV_SQL = f"WITH {_RUN_COUNTS}\nSELECT result_name, records AS rows_written FROM counts"

PUBLISH_SNAPSHOTS_SQL = f"""WITH {_RUN_COUNTS}
SELECT result_name || '_agg' AS table_name, r.run_id, records AS rows
FROM counts, (VALUES ('r1'), ('r2')) AS r(run_id)
WHERE records > 0"""

REPORT_BUNDLE_SQL = f"""WITH {_RUN_COUNTS}
SELECT 'fact' AS member, (SELECT count(*) FROM history) AS records
UNION ALL SELECT 'hourly', records FROM counts WHERE result_name = 'hourly_usage'
UNION ALL SELECT 'daily', records FROM counts WHERE result_name = 'daily_usage'
UNION ALL SELECT 'nodes', records FROM counts WHERE result_name = 'node_usage'
UNION ALL SELECT 'jobs', records FROM counts WHERE result_name = 'job_usage'
UNION ALL SELECT 'billing', records FROM counts WHERE result_name = 'billing'
UNION ALL SELECT 'job_persistence', records FROM counts WHERE result_name = 'job_usage'"""

BACKFILL_FACT_HISTORY_SQL = f"""WITH {HISTORY}
SELECT CAST(timestamp AS DATE) AS event_date, count(*) AS rows FROM history GROUP BY 1"""

APPEND_TABLE_SQL = f"""WITH {LANDING}
SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
  duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio FROM usage_fact
UNION ALL
SELECT timestamp, node_id, gpu_id, job_id, gpu_utilization_percent, memory_used_gb, memory_total_gb,
  duration_seconds, usage_category, memory_efficiency, gpu_efficiency_ratio FROM ({FACT_FORM})"""
