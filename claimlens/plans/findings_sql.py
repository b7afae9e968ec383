"""Reference SQL (DuckDB) for the findings jobs."""

from claimlens.plans.audit_sql import findings_sql

PRIOR_AFTER_MERGE_SQL = f"""
WITH found AS ({findings_sql('2026-12-31')})
SELECT ClaimID, AlgorithmID, IDDATE FROM prior_findings
UNION ALL
SELECT DISTINCT CLAIM AS ClaimID, CAST(1490 AS BIGINT) AS AlgorithmID, DATE '2026-12-31' AS IDDATE
FROM found f
WHERE NOT EXISTS (SELECT 1 FROM prior_findings p
                  WHERE p.AlgorithmID = 1490 AND UPPER(p.ClaimID) = UPPER(f.CLAIM))"""

FINDINGS_BY_RUN_SQL = f"""
SELECT * FROM ({findings_sql('2026-06-30')})
UNION ALL
SELECT * FROM ({findings_sql('2026-12-31')})"""

FINDINGS_CHANGES_SQL = f"""
WITH a AS ({findings_sql('2026-06-30')}), b AS ({findings_sql('2026-12-31')})
SELECT COALESCE(a.CLAIM, b.CLAIM) AS CLAIM,
  CASE WHEN a.CLAIM IS NULL THEN 'new' WHEN b.CLAIM IS NULL THEN 'dropped'
       WHEN a.OVPAMT <> b.OVPAMT OR a.ReferenceClaim IS DISTINCT FROM b.ReferenceClaim
       THEN 'changed' ELSE 'same' END AS change,
  a.OVPAMT AS OVPAMT_before, b.OVPAMT AS OVPAMT_after,
  a.ReferenceClaim AS ReferenceClaim_before, b.ReferenceClaim AS ReferenceClaim_after
FROM a FULL OUTER JOIN b ON a.CLAIM = b.CLAIM"""
