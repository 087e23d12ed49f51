"""Reference SQL (DuckDB dialect) stating what the reporting queries return.

The SQL runs over the four input tables registered as views under their own
names. It is written independently of the Spark jobs, row by row and with
plain window functions, so that tests can compare the two. ``LAYERS`` defines
the shared chain (effective request, file status, conformed, standardized and
annotated rows, exception log, clean rows, gold); each query adds one final
SELECT.
"""

from __future__ import annotations

# Unicode white space as Python's str.strip sees it (RE2 has no Unicode \s).
_WS = r"[\t\n\x0b\f\r\x1c-\x1f\x{85}\p{Z}]"


def _strip(x: str) -> str:
    return "regexp_replace(" + x + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


_NA = (
    "'', 'NA', 'N/A', 'n/a', '#N/A', '#N/A N/A', '#NA', '<NA>', 'NULL', 'null', 'None', "
    "'NaN', 'nan', '-NaN', '-nan', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'"
)
_STD = ["report_month", "team", "indicator_code", "region", "gender", "age_band", "value",
        "submitted_on"]


def _cell(col: str) -> str:
    raw = f"CASE WHEN s.p_{col} IS NULL THEN NULL ELSE r.cells[s.p_{col}] END"
    return f"CASE WHEN ({raw}) IN ({_NA}) THEN NULL ELSE ({raw}) END AS {col}"


def _blank(x: str) -> str:
    return f"({x} IS NULL OR {_strip(x)} = '')"


_TEXT = "CASE WHEN {x} = floor({x}) AND abs({x}) < 1e15 THEN CAST(CAST({x} AS BIGINT) AS VARCHAR) || '.0' ELSE CAST({x} AS VARCHAR) END"


def _num_text(x: str) -> str:
    return _TEXT.format(x=x)


LAYERS = f"""
eff AS (
  SELECT load_month, run_id, requested_at FROM (
    SELECT *, row_number() OVER (PARTITION BY load_month ORDER BY requested_at DESC, run_id ASC) AS rn
    FROM load_requests) WHERE rn = 1
),
hdr AS (
  SELECT f.*, list_transform(header, lambda h: {_strip('h')}) AS stripped FROM submission_files f
),
hmap AS (
  SELECT *, list_transform(stripped, lambda h: CASE
      WHEN h IN ('report_month', 'team', 'indicator_code', 'region', 'gender', 'age_band', 'value', 'submitted_on') THEN h
      WHEN h = 'month' THEN 'report_month' WHEN h = 'indicator' THEN 'indicator_code'
      WHEN h = 'reported_value' THEN 'value' WHEN h = 'age_group' THEN 'age_band'
      WHEN h = 'submission_date' THEN 'submitted_on' ELSE NULL END) AS mapped
  FROM hdr
),
hpos AS (
  SELECT *,
    {", ".join(f"list_position(mapped, '{c}') AS p_{c}" for c in _STD)},
    len(list_filter(mapped, lambda x: x IS NOT NULL)) <> len(list_distinct(list_filter(mapped, lambda x: x IS NOT NULL))) AS conflict
  FROM hmap
),
fs AS (
  SELECT h.*, e.run_id AS effective_run_id, e.requested_at AS t
  FROM hpos h LEFT JOIN eff e USING (load_month)
),
intime AS (
  SELECT file_id, row_number() OVER (PARTITION BY load_month, source_file ORDER BY received_at DESC, file_id DESC) AS vrank
  FROM fs WHERE t IS NOT NULL AND received_at <= t
),
status AS (
  SELECT fs.*, CASE
      WHEN t IS NULL THEN 'no_request'
      WHEN received_at > t THEN 'late'
      WHEN i.vrank > 1 THEN 'superseded'
      WHEN file_format = 'xlsx' AND coalesce(sheet_name, '') <> 'submission' THEN 'unreadable'
      WHEN conflict THEN 'header_conflict'
      ELSE 'loaded' END AS status
  FROM fs LEFT JOIN intime i USING (file_id)
),
conf AS (
  SELECT s.load_month, s.source_file, s.file_id, r.record_no AS row_ref, s.t,
    {", ".join(_cell(c) for c in _STD)}
  FROM submission_records r JOIN status s ON r.file_id = s.file_id AND s.status = 'loaded'
),
std AS (
  SELECT load_month, source_file, file_id, row_ref, report_month, team, indicator_code,
    CASE WHEN {_strip('region')} IN ('NORTH', 'Nrth') THEN 'North' ELSE {_strip('region')} END AS region,
    gender, age_band,
    CASE WHEN regexp_full_match({_strip('value')}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST({_strip('value')} AS DOUBLE) END AS value,
    replace(submitted_on, '/', '-') AS submitted_on,
    strftime(timezone('UTC', t), '%Y-%m-%dT%H:%M:%S') AS loaded_at,
    strftime(timezone('UTC', t), '%Y-%m-%dT%H:%M:%S') || '+00:00' AS created_at
  FROM conf
),
fence AS (
  SELECT file_id, count(value) AS n, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.75) AS p75
  FROM std GROUP BY file_id
),
ctx AS (
  SELECT std.*,
    row_ref > min(row_ref) OVER (PARTITION BY file_id, report_month, team, indicator_code, region, gender, age_band) AS is_dup,
    f.n AS fence_n, f.p75 + 3 * (f.p75 - f.p25) AS upper,
    coalesce(indicator_code IN (SELECT indicator_code FROM indicator_registry WHERE indicator_code IS NOT NULL), false) AS known
  FROM std JOIN fence f USING (file_id)
),
issues AS (
  SELECT *, 1 AS rule_no, 'report_month' AS field, 'Missing required field' AS issue, 'error' AS severity FROM ctx WHERE {_blank('report_month')}
  UNION ALL SELECT *, 2, 'team', 'Missing required field', 'error' FROM ctx WHERE {_blank('team')}
  UNION ALL SELECT *, 3, 'indicator_code', 'Missing required field', 'error' FROM ctx WHERE {_blank('indicator_code')}
  UNION ALL SELECT *, 4, 'value', 'Missing required field', 'error' FROM ctx WHERE value IS NULL
  UNION ALL SELECT *, 5, 'indicator_code', 'Indicator code not found in registry', 'error' FROM ctx WHERE NOT known
  UNION ALL SELECT *, 6, 'value', 'Value is not numeric', 'error' FROM ctx WHERE value IS NULL
  UNION ALL SELECT *, 7, 'value', 'Negative values not allowed', 'error' FROM ctx WHERE value < 0
  UNION ALL SELECT *, 8, 'region', 'Missing region (disaggregation incomplete)', 'warning' FROM ctx WHERE {_blank('region')}
  UNION ALL SELECT *, 9, 'region', 'Invalid region value: ' || region, 'warning' FROM ctx
    WHERE NOT {_blank('region')} AND region NOT IN ('North', 'South', 'East', 'West')
  UNION ALL SELECT *, 10, 'submitted_on', 'Invalid date format (expected YYYY-MM-DD)', 'warning' FROM ctx
    WHERE submitted_on IS NULL OR NOT regexp_full_match(submitted_on, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
  UNION ALL SELECT *, 11, 'record', 'Duplicate record detected on keys: report_month, team, indicator_code, region, gender, age_band', 'warning' FROM ctx WHERE is_dup
  UNION ALL SELECT *, 12, 'value', 'Potential outlier value: ' || {_num_text('value')} || ' (upper bound ~ ' || {_num_text('round_even(upper, 2)')} || ')', 'warning'
    FROM ctx WHERE fence_n > 10 AND value > upper
),
rejected AS (
  SELECT DISTINCT file_id, row_ref FROM issues WHERE severity = 'error'
),
clean AS (
  SELECT std.* FROM std ANTI JOIN rejected USING (file_id, row_ref)
),
gold AS (
  SELECT g.report_month, g.indicator_code, g.region, g.gender, g.age_band, g.actual_value,
    r.baseline, r.target,
    CASE WHEN r.target IS NULL OR r.target = 0 THEN NULL
         ELSE round((g.actual_value / r.target)::DECIMAL(28, 12), 4)::DOUBLE END AS progress_to_target
  FROM (SELECT report_month, indicator_code, region, gender, age_band, sum(value) AS actual_value
        FROM clean GROUP BY ALL) g
  LEFT JOIN indicator_registry r USING (indicator_code)
),
national AS (
  SELECT g.report_month, g.indicator_code, r.indicator_name, sum(g.actual_value) AS actual_value,
    max(g.baseline) AS baseline, max(g.target) AS target
  FROM gold g JOIN indicator_registry r USING (indicator_code)
  GROUP BY g.report_month, g.indicator_code, r.indicator_name
),
national_summary AS (
  SELECT *, CASE WHEN target IS NULL OR target = 0 THEN NULL
    ELSE round((actual_value / target)::DECIMAL(28, 12), 4)::DOUBLE END AS progress_to_target
  FROM national
),
late AS (
  SELECT report_month, team, count(*)::BIGINT AS flagged_rows FROM std
  WHERE submitted_on IS NULL OR length(submitted_on) < 10 GROUP BY ALL
),
months AS (SELECT DISTINCT load_month AS report_month FROM load_requests),
sent AS (
  SELECT report_month, strftime((report_month || '-01')::DATE + INTERVAL 1 MONTH, '%Y-%m') AS next_month,
    indicator_code, split_part(source_file, '_submission_', 1) AS sender, sum(value) AS value
  FROM clean WHERE regexp_full_match(report_month, '[0-9]{{4}}-(0[1-9]|1[0-2])') GROUP BY ALL
),
reported AS (
  SELECT split_part(source_file, '_submission_', 1) AS sender, load_month, count(record_no)::BIGINT AS rows
  FROM status LEFT JOIN submission_records USING (file_id) WHERE status = 'loaded' GROUP BY ALL
)
"""

ISSUE_COLUMNS = "load_month, source_file, row_ref, field, issue, severity"

# Final SELECT per query, over the LAYERS chain.
QUERIES = {
    "file_status": "SELECT file_id, load_month, source_file, status, effective_run_id FROM status",
    "header_conformance": """SELECT file_id,
        list_filter(['report_month', 'team', 'indicator_code', 'region', 'gender', 'age_band', 'value', 'submitted_on'],
                    lambda c: NOT list_contains(mapped, c)) AS missing,
        list_transform(list_filter(list_zip(stripped, mapped), lambda z: z[2] IS NULL), lambda z: z[1]) AS ignored,
        len(list_filter(list_zip(stripped, mapped), lambda z: z[2] IS NOT NULL AND z[2] <> z[1]))::BIGINT AS aliased,
        conflict FROM hpos""",
    "conform_records": f"SELECT load_month, source_file, file_id, row_ref, {', '.join(_STD)} FROM conf",
    "standardize_values": f"SELECT load_month, source_file, file_id, row_ref, {', '.join(_STD)}, loaded_at FROM std",
    "misfiled_rows": """SELECT load_month, report_month, count(*)::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files
        FROM std WHERE report_month IS NOT NULL AND report_month <> load_month GROUP BY ALL""",
    "empty_month_requests": """SELECT run_id, load_month, requested_at FROM load_requests q
        WHERE NOT EXISTS (SELECT 1 FROM submission_files f WHERE f.load_month = q.load_month AND f.received_at <= q.requested_at)""",
    "dq_required": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no <= 4",
    "dq_unknown_indicator": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 5",
    "dq_non_numeric": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 6",
    "dq_negative": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 7",
    "dq_missing_region": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 8",
    "dq_invalid_region": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 9",
    "dq_date_format": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 10",
    "dq_duplicates": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 11",
    "dq_outliers": f"SELECT {ISSUE_COLUMNS} FROM issues WHERE rule_no = 12",
    "outlier_fences": """SELECT s.load_month, s.source_file, f.n::BIGINT AS n, f.p25, f.p75,
        f.p75 + 3 * (f.p75 - f.p25) AS upper, f.n > 10 AS applies
        FROM fence f JOIN (SELECT DISTINCT file_id, load_month, source_file FROM std) s USING (file_id)""",
    "dq_exceptions": f"SELECT {ISSUE_COLUMNS}, report_month, team, indicator_code, created_at FROM issues",
    "clean_submissions_rows": f"SELECT load_month, source_file, row_ref, {', '.join(_STD)}, loaded_at FROM clean",
    "gold_mart": "SELECT * FROM gold",
    "national_summary": """SELECT report_month, indicator_code, indicator_name, actual_value, baseline, target,
        progress_to_target FROM national_summary""",
    "national_trend": """SELECT report_month, indicator_code, indicator_name, actual_value, target,
        progress_to_target FROM national_summary""",
    "intake_stats": """SELECT m.report_month, coalesce(s.teams, 0)::BIGINT AS teams_reporting,
        coalesce(s.files, 0)::BIGINT AS files_received, coalesce(s.n, 0)::BIGINT AS raw_rows
        FROM months m LEFT JOIN (SELECT report_month, count(DISTINCT team) AS teams,
        count(DISTINCT source_file) AS files, count(*) AS n FROM std GROUP BY ALL) s USING (report_month)""",
    "clean_row_counts": """SELECT m.report_month, coalesce(c.n, 0)::BIGINT AS clean_rows FROM months m
        LEFT JOIN (SELECT report_month, count(*) AS n FROM clean GROUP BY ALL) c USING (report_month)""",
    "dq_monthly": "SELECT report_month, severity, count(*)::BIGINT AS n FROM issues GROUP BY ALL",
    "severity_counts": """SELECT report_month, severity, n,
        row_number() OVER (PARTITION BY report_month ORDER BY severity)::BIGINT AS pos
        FROM (SELECT report_month, severity, count(*)::BIGINT AS n FROM issues
              WHERE report_month IS NOT NULL GROUP BY ALL)""",
    "late_flags": "SELECT * FROM late",
    "late_teams_by_month": """SELECT report_month, team, flagged_rows AS rows_submitted FROM late
        WHERE report_month IS NOT NULL""",
    "top_late_teams": """SELECT report_month, rank, team, rows_submitted FROM (
        SELECT report_month, team, flagged_rows AS rows_submitted,
          row_number() OVER (PARTITION BY report_month ORDER BY flagged_rows DESC, team ASC NULLS LAST)::BIGINT AS rank
        FROM late WHERE report_month IS NOT NULL) WHERE rank <= 3""",
    "top_indicators": """SELECT report_month, rank, indicator_code, indicator_name, actual_value, target,
        progress_to_target FROM (
        SELECT *, row_number() OVER (PARTITION BY report_month
          ORDER BY progress_to_target DESC NULLS LAST, indicator_code ASC)::BIGINT AS rank
        FROM national_summary) WHERE rank <= 6""",
    "registry_coverage": """SELECT m.report_month, r.indicator_code, coalesce(c.n, 0)::BIGINT AS clean_rows,
        coalesce(c.teams, 0)::BIGINT AS teams, coalesce(c.n, 0) > 0 AS reported
        FROM months m CROSS JOIN (SELECT DISTINCT indicator_code FROM indicator_registry) r
        LEFT JOIN (SELECT report_month, indicator_code, count(*) AS n, count(DISTINCT team) AS teams
                   FROM clean GROUP BY ALL) c ON c.report_month = m.report_month AND c.indicator_code = r.indicator_code""",
    "exception_rollup": """SELECT load_month, team, field, issue, count(*)::BIGINT AS issues,
        count(DISTINCT (source_file, row_ref))::BIGINT AS rows, count(DISTINCT source_file)::BIGINT AS files
        FROM issues GROUP BY ALL""",
    "team_quality_scorecard": """SELECT load_month, team, count(*)::BIGINT AS raw_rows,
        count(*) FILTER (WHERE NOT err)::BIGINT AS clean_rows, count(*) FILTER (WHERE err)::BIGINT AS error_rows,
        count(*) FILTER (WHERE warn)::BIGINT AS warning_rows,
        count(*) FILTER (WHERE submitted_on IS NULL OR length(submitted_on) < 10)::BIGINT AS late_rows,
        round((count(*) FILTER (WHERE NOT err) / count(*))::DECIMAL(28, 12), 4)::DOUBLE AS accept_rate
        FROM (SELECT s.*, EXISTS (SELECT 1 FROM issues i WHERE i.file_id = s.file_id AND i.row_ref = s.row_ref AND i.severity = 'error') AS err,
                          EXISTS (SELECT 1 FROM issues i WHERE i.file_id = s.file_id AND i.row_ref = s.row_ref AND i.severity = 'warning') AS warn
              FROM std s) GROUP BY ALL""",
    "cross_file_key_overlap": """SELECT report_month, team, indicator_code, region, gender, age_band,
        count(DISTINCT (load_month, source_file))::BIGINT AS files, count(*)::BIGINT AS rows, sum(value) AS total_value
        FROM clean GROUP BY ALL HAVING count(DISTINCT (load_month, source_file)) >= 2""",
    "team_month_coverage": """SELECT split_part(source_file, '_submission_', 1) AS team, load_month,
        count(*) FILTER (WHERE status = 'loaded')::BIGINT AS loaded_files,
        count(*) FILTER (WHERE status <> 'loaded')::BIGINT AS other_files,
        coalesce(sum(n) FILTER (WHERE status = 'loaded'), 0)::BIGINT AS rows,
        max(received_at) AS last_received_at
        FROM status LEFT JOIN (SELECT file_id, count(*) AS n FROM submission_records GROUP BY ALL) USING (file_id)
        GROUP BY ALL""",
    "quarterly_report": f"""SELECT q.quarter, q.indicator_code,
        coalesce(nullif(concat_ws(',', CASE WHEN q.g // 4 = 0 THEN 'region' END, CASE WHEN q.g // 2 % 2 = 0 THEN 'gender' END,
          CASE WHEN q.g % 2 = 0 THEN 'age_band' END), ''), 'total') AS breakdown,
        q.region, q.gender, q.age_band, r.indicator_name, q.actual_value, q.months, r.target,
        CASE WHEN r.target <> 0 THEN round((q.actual_value / r.target)::DECIMAL(28, 12), 4)::DOUBLE END AS progress_to_target
        FROM (SELECT quarter, indicator_code, region, gender, age_band, GROUPING(region, gender, age_band) AS g,
                sum(value) AS actual_value, count(DISTINCT report_month)::BIGINT AS months
              FROM (SELECT report_month[:4] || '-Q' || ((report_month[6:7]::INT + 2) // 3) AS quarter, report_month, indicator_code, value,
                      CASE WHEN NOT {_blank('region')} THEN region END AS region, CASE WHEN NOT {_blank('gender')} THEN gender END AS gender,
                      CASE WHEN NOT {_blank('age_band')} THEN age_band END AS age_band
                    FROM clean WHERE regexp_full_match(report_month, '[0-9]{{4}}-(0[1-9]|1[0-2])'))
              GROUP BY quarter, indicator_code, CUBE (region, gender, age_band)) q
        JOIN indicator_registry r USING (indicator_code)""",
    "figure_reliability": """SELECT m.report_month, m.indicator_code, n.actual_value, duplicate_value, outlier_value, overlap_value,
        undoubted_value, n.target, n.progress_to_target,
        CASE WHEN n.target <> 0 THEN round((undoubted_value / n.target)::DECIMAL(28, 12), 4)::DOUBLE END AS undoubted_progress
        FROM (SELECT report_month, indicator_code,
                coalesce(sum(value) FILTER (WHERE is_dup), 0) AS duplicate_value, coalesce(sum(value) FILTER (WHERE high), 0) AS outlier_value,
                coalesce(sum(value) FILTER (WHERE shared), 0) AS overlap_value,
                coalesce(sum(value) FILTER (WHERE NOT is_dup AND NOT high AND NOT shared), 0) AS undoubted_value
              FROM (SELECT c.*, c.fence_n > 10 AND c.value > c.upper AS high,
                      min(file_id) OVER k <> max(file_id) OVER k AS shared
                    FROM ctx c SEMI JOIN clean USING (file_id, row_ref)
                    WINDOW k AS (PARTITION BY report_month, team, indicator_code, region, gender, age_band)) GROUP BY ALL) m
        JOIN national_summary n ON n.report_month = m.report_month AND n.indicator_code = m.indicator_code""",
    "monthly_change_drivers": """SELECT report_month, indicator_code, sender, value, previous_value, change,
        EXISTS (SELECT 1 FROM sent s WHERE s.report_month = d.report_month AND s.sender = d.sender) AS reported,
        EXISTS (SELECT 1 FROM sent s WHERE s.next_month = d.report_month AND s.sender = d.sender) AS reported_before,
        sum(change) OVER (PARTITION BY report_month, indicator_code) AS national_change
        FROM (SELECT *, CASE WHEN abs(coalesce(value, 0) - coalesce(previous_value, 0))
                  <= 1e-9 * greatest(abs(coalesce(value, 0)), abs(coalesce(previous_value, 0))) THEN 0
                ELSE coalesce(value, 0) - coalesce(previous_value, 0) END AS change
              FROM (SELECT coalesce(a.report_month, b.next_month) AS report_month, coalesce(a.indicator_code, b.indicator_code) AS indicator_code,
                      coalesce(a.sender, b.sender) AS sender, a.value, b.value AS previous_value
                    FROM sent a FULL JOIN sent b
                      ON b.next_month = a.report_month AND b.indicator_code = a.indicator_code AND b.sender = a.sender)
              WHERE report_month IN (SELECT report_month FROM sent) AND report_month IN (SELECT next_month FROM sent)) d""",
    "missing_reports": """SELECT s.sender, m.report_month AS load_month, l.load_month AS last_month,
        (SELECT count(*) FROM months x WHERE x.report_month > l.load_month AND x.report_month <= m.report_month)::BIGINT AS months_missed,
        l.rows AS last_rows,
        (SELECT arg_max(status, (received_at, file_id)) FROM status f WHERE f.load_month = m.report_month
           AND split_part(f.source_file, '_submission_', 1) = s.sender) AS status
        FROM (SELECT DISTINCT sender FROM reported) s CROSS JOIN months m
        JOIN reported l ON l.sender = s.sender AND l.load_month =
          (SELECT max(load_month) FROM reported r WHERE r.sender = s.sender AND r.load_month < m.report_month)
        WHERE NOT EXISTS (SELECT 1 FROM reported r WHERE r.sender = s.sender AND r.load_month = m.report_month)""",
}


def expected_sql(name: str) -> str:
    """Full DuckDB SQL for one query: the shared chain plus its final SELECT."""
    return "WITH " + LAYERS.strip() + "\n" + QUERIES[name]


def expected_queries() -> dict[str, str]:
    return {name: expected_sql(name) for name in QUERIES}
