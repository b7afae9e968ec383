"""Reference SQL (DuckDB) for loading the 'adjustments' extract lines.

A plain split on the separator: it states the result for extracts whose
quoted fields hold no separator, which is true of the test tables.  Lines
are de-duplicated on (file, line number), one trailing carriage return is
dropped, quotes around a field are removed, 'NULL' and empty fields are
NULL, and a file with a line of the wrong field count or an unconvertible
date or amount contributes no rows.
"""

ADJUSTMENT_ROWS_SQL = r"""
WITH l AS (
  SELECT DISTINCT ON (file_name, line_no) file_name, line_no,
         regexp_replace(line, '\r$', '') AS line
  FROM extract_files WHERE table_name = 'adjustments' AND line_no > 1
),
f AS (
  SELECT file_name, line_no, len(string_split(line, ';')) AS n,
    list_transform(string_split(line, ';'),
      lambda x: CASE WHEN regexp_replace(x, '^"(.*)"$', '\1') IN ('NULL', '') THEN NULL
                ELSE regexp_replace(x, '^"(.*)"$', '\1') END) AS p
  FROM l
),
t AS (
  SELECT file_name, n, p[1] AS ClaimID, p[2] AS ClaimLineNumber, p[3] AS raw_date,
    CAST(try_strptime(p[3], '%Y%m%d') AS DATE) AS ClaimPaidDate, p[4] AS raw_amount,
    TRY_CAST(p[4] AS DECIMAL(38, 9)) AS LinePaidAmt, p[5] AS Rev_Code, p[6] AS HCPC_CPT,
    p[7] AS ClaimStatus, p[8] AS LineStatus, p[9] AS PlanID, p[10] AS ClaimSystem
  FROM f
),
bad AS (
  SELECT DISTINCT file_name FROM t
  WHERE n <> 10 OR (raw_date IS NOT NULL AND ClaimPaidDate IS NULL)
     OR (raw_amount IS NOT NULL AND LinePaidAmt IS NULL)
)
SELECT ClaimID, ClaimLineNumber, ClaimPaidDate, LinePaidAmt, Rev_Code, HCPC_CPT, ClaimStatus,
       LineStatus, PlanID, ClaimSystem
FROM t WHERE file_name NOT IN (SELECT file_name FROM bad)
"""


def _line_tests(table: str, sep: str, null_text: str, width: int, dates: dict,
                 numbers: dict) -> str:
    """Per data line of ``table``'s files: the file and whether the line is bad."""
    tests = [f"n <> {width}"]
    tests += [f"(p[{i}] IS NOT NULL AND try_strptime(p[{i}], '{fmt}') IS NULL)"
              for i, fmt in dates.items()]
    tests += [f"(p[{i}] IS NOT NULL AND TRY_CAST(p[{i}] AS {kind}) IS NULL)"
              for i, kind in numbers.items()]
    return f"""
  SELECT file_name, ({' OR '.join(tests)}) AS bad FROM (
    SELECT file_name, len(string_split(line, '{sep}')) AS n,
      list_transform(string_split(line, '{sep}'),
        lambda x: CASE WHEN regexp_replace(x, '^"(.*)"$', '\\1') IN ('{null_text}', '')
                       THEN NULL ELSE regexp_replace(x, '^"(.*)"$', '\\1') END) AS p
    FROM (SELECT DISTINCT ON (file_name, line_no) file_name,
                 regexp_replace(line, '\\r$', '') AS line
          FROM extract_files WHERE table_name = '{table}' AND line_no > 1))"""


# Status of every extract file: loaded with its data-line count, rejected, or
# skipped when its table has no flat spec (the test tables' two specs).
FILE_STATUS_SQL = f"""
WITH checks AS (
  {_line_tests('adjustments', ';', 'NULL', 10, {3: '%Y%m%d'}, {4: 'DECIMAL(38, 9)'})}
  UNION ALL
  {_line_tests('excluded_claims', ',', '', 3, {2: '%Y-%m-%d'}, {})}
),
per_file AS (
  SELECT file_name, COUNT(*) AS n, BOOL_OR(bad) AS bad FROM checks GROUP BY file_name
),
files AS (SELECT DISTINCT file_name, table_name FROM extract_files)
SELECT f.file_name, f.table_name,
  CASE WHEN f.table_name NOT IN ('adjustments', 'excluded_claims') THEN 'skipped'
       WHEN COALESCE(p.bad, FALSE) THEN 'rejected' ELSE 'loaded' END AS status,
  CAST(CASE WHEN f.table_name NOT IN ('adjustments', 'excluded_claims')
            OR COALESCE(p.bad, FALSE) THEN 0 ELSE COALESCE(p.n, 0) END AS BIGINT) AS rows_loaded
FROM files f LEFT JOIN per_file p ON p.file_name = f.file_name
"""

ADJUSTED_BY_PLAN_SQL = f"""
SELECT PlanID, ClaimSystem, COUNT(*) AS adjustments, SUM(LinePaidAmt) AS adjusted
FROM ({ADJUSTMENT_ROWS_SQL}) GROUP BY PlanID, ClaimSystem"""
