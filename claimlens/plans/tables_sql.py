"""Reference SQL (DuckDB) for the table-publishing queries, over the input
tables registered as views under their names.  Days are UTC days."""

SESSION_LOG_ROWS_SQL = "SELECT Uuid, ID, StartTimeUTC, EndTimeUTC, Source FROM session_log"

SESSION_LOG_WITH_HOST_SQL = """
SELECT Uuid, ID, StartTimeUTC, EndTimeUTC, Source,
       CAST(NULL AS STRUCT(name VARCHAR, slots BIGINT)) AS Host
FROM session_log"""

RUNS_PER_START_DAY_SQL = """
SELECT CAST(timezone('UTC', StartTimeUTC) AS DATE) AS partition_day, COUNT(*) AS rows
FROM session_log GROUP BY 1"""

RUNS_PER_LOAD_DAY_SQL = """
SELECT CASE WHEN StartTimeUTC < TIMESTAMPTZ '2026-10-01 00:00:00+00'
            THEN DATE '2026-10-01' ELSE DATE '2027-01-01' END AS partition_day,
       COUNT(*) AS rows
FROM session_log GROUP BY 1"""

RUNS_PER_ID_RANGE_SQL = """
SELECT CASE WHEN ID IS NULL THEN 'null'
            WHEN ID >= 1 AND ID < 100000 THEN 'range' ELSE 'out_of_range' END AS bucket_kind,
       CASE WHEN ID >= 1 AND ID < 100000 THEN CAST(1 + 10 * FLOOR((ID - 1) / 10) AS BIGINT) END
         AS bucket_start,
       COUNT(*) AS rows
FROM session_log GROUP BY 1, 2"""

UNEXPIRED_RUNS_SQL = """
SELECT Uuid, ID, StartTimeUTC, EndTimeUTC, Source FROM session_log
WHERE CAST(timezone('UTC', StartTimeUTC) AS DATE) + INTERVAL 1 DAY + INTERVAL 90 DAY
      > TIMESTAMP '2026-12-31 00:00:00'"""

PRIOR_FINDINGS_ROWS_SQL = "SELECT ClaimID, AlgorithmID, IDDATE FROM prior_findings"

RULE_1490_VIEW_SQL = """
SELECT UPPER(ClaimID) AS ClaimID, IDDATE FROM prior_findings WHERE AlgorithmID = 1490"""

LINES_PER_PAID_MONTH_SQL = """
SELECT CAST(date_trunc('month', PaidDate) AS DATE) AS paid_month, COUNT(*) AS rows
FROM claim_lines GROUP BY 1"""

CLAIM_JSON_LINES_SQL = """
WITH docs AS (
  SELECT record_id, json_extract_string(body, '$.claim') AS claim,
         unnest(CAST(json_extract(body, '$.lines') AS JSON[])) AS l
  FROM claim_json
)
SELECT record_id, claim AS ClaimID, CAST(json_extract(l, '$.seq') AS BIGINT) AS Line_Seq,
       json_extract_string(l, '$.rev') AS Revenue_Code,
       json_extract_string(l, '$.hcpc') AS HCPC_CODE,
       TRY_CAST(json_extract_string(l, '$.paid') AS DOUBLE) AS LinePaid,
       json_extract_string(l, '$.modifiers."1"') AS MODIFIER_CD,
       json_extract_string(l, '$.modifiers."2"') AS MODIFIER_CD2,
       json_extract_string(l, '$.modifiers."3"') AS MODIFIER_CD3,
       json_extract_string(l, '$.modifiers."4"') AS MODIFIER_CD4
FROM docs"""

DAILY_RUNS_SQL = """
WITH d AS (SELECT DISTINCT Uuid, ID, StartTimeUTC, EndTimeUTC, Source FROM session_log)
SELECT CAST(timezone('UTC', StartTimeUTC) AS DATE) AS day, COUNT(DISTINCT Uuid) AS runs,
       COALESCE(SUM(CASE WHEN epoch_us(EndTimeUTC) >= epoch_us(StartTimeUTC)
                         THEN (epoch_us(EndTimeUTC) - epoch_us(StartTimeUTC)) / 1e6 END), 0)
         AS seconds
FROM d GROUP BY 1"""


def _entries(doc: str, path: str) -> str:
    """A digit-keyed JSON object as a list of {key, value} ordered by the
    key's integer value; NULL when the object is missing or null."""
    return f"""CASE WHEN json_type({doc}, '{path}') IS NULL OR json_type({doc}, '{path}') = 'NULL'
      THEN NULL ELSE list_transform(list_sort(list_transform(json_keys({doc}, '{path}'),
        lambda k: struct_pack(n := TRY_CAST(k AS DECIMAL(38, 0)), key := k,
             value := json_extract_string({doc}, '{path}."' || k || '"')))),
        lambda e: struct_pack(key := e.key, value := e.value)) END"""


_LINES = f"""CASE WHEN json_type(body, '$.lines') IS NULL OR json_type(body, '$.lines') = 'NULL'
      THEN NULL ELSE list_transform(CAST(json_extract(body, '$.lines') AS JSON[]),
        lambda l: struct_pack(seq := TRY_CAST(json_extract_string(l, '$.seq') AS BIGINT),
                         rev := json_extract_string(l, '$.rev'),
                         hcpc := json_extract_string(l, '$.hcpc'),
                         paid := TRY_CAST(json_extract_string(l, '$.paid') AS DOUBLE),
                         modifiers := {_entries('l', '$.modifiers')})) END"""

DIGIT_KEYED_ENTRIES_SQL = f"""
SELECT record_id, {_entries('body', '$.diagnoses')} AS diagnoses,
       {_entries('body', '$.adjudication.codes')} AS adjudication_codes
FROM claim_json"""

NORMALIZED_LINES_SQL = f"""
SELECT record_id, {_LINES} AS lines FROM claim_json"""

CLAIM_RECORDS_SQL = f"""
SELECT record_id, json_extract_string(body, '$.claim') AS claim,
  CASE WHEN json_type(body, '$.member') IS NULL OR json_type(body, '$.member') = 'NULL'
       THEN NULL ELSE struct_pack(id := json_extract_string(body, '$.member.id'),
                                  plan := json_extract_string(body, '$.member.plan'),
                                  dob := TRY_CAST(json_extract_string(body, '$.member.dob') AS DATE))
  END AS member,
  {_entries('body', '$.diagnoses')} AS diagnoses,
  {_LINES} AS lines,
  CASE WHEN json_type(body, '$.tags') IS NULL OR json_type(body, '$.tags') = 'NULL'
       THEN NULL ELSE CAST(json_extract(body, '$.tags') AS VARCHAR[]) END AS tags,
  json_extract_string(body, '$.notes') AS notes
FROM claim_json"""


REDEFINED_CLAIM_RECORDS_SQL = f"""
SELECT record_id, claim,
  CASE WHEN member IS NOT NULL THEN struct_pack(id := member.id, plan := member.plan, dob := member.dob,
                                                phone := CAST(NULL AS VARCHAR)) END AS member,
  diagnoses,
  list_transform(lines, lambda l: struct_pack(seq := l.seq, rev := l.rev, hcpc := l.hcpc, paid := l.paid,
                                              modifiers := l.modifiers, units := CAST(NULL AS BIGINT))) AS lines,
  tags, notes
FROM ({CLAIM_RECORDS_SQL})"""

#: which documents lack a claim, their member's id, or a number or service code of a line
BROKEN_CLAIM_RECORDS_SQL = f"""
WITH lines AS (SELECT record_id, unnest(lines) AS line FROM ({CLAIM_RECORDS_SQL}))
SELECT record_id, 'claim' AS path, 1 AS nulls FROM ({CLAIM_RECORDS_SQL}) WHERE claim IS NULL
UNION ALL
SELECT record_id, 'member.id', 1 FROM ({CLAIM_RECORDS_SQL}) WHERE member IS NOT NULL AND member.id IS NULL
UNION ALL
SELECT record_id, 'lines.seq', COUNT(*) FROM lines WHERE line IS NOT NULL AND line.seq IS NULL GROUP BY record_id
UNION ALL
SELECT record_id, 'lines.hcpc', COUNT(*) FROM lines WHERE line IS NOT NULL AND line.hcpc IS NULL GROUP BY record_id"""

VIEWS_AFTER_EVOLUTION_SQL = """
SELECT 'runs_all' AS view_name, ['EndTimeUTC', 'Host', 'ID', 'Source', 'StartTimeUTC', 'Uuid'] AS columns,
       COUNT(*) AS rows, TRUE AS metadata_kept FROM session_log
UNION ALL
SELECT 'runs_manual', ['EndTimeUTC', 'Host', 'ID', 'Source', 'StartTimeUTC', 'Uuid'], COUNT(*), TRUE
FROM session_log WHERE Source = 'manual'
UNION ALL
SELECT 'runs_per_source', ['Source', 'runs'], COUNT(*), TRUE FROM (SELECT DISTINCT Source FROM session_log)"""
