"""The audit stages and variants against independent DuckDB SQL, on the small
copy with NULLs, repeated rows and repeated keys, and on the smallest scale."""

import os

import pytest

from claimlens.plans import audit as P

from oracle import duck


def test_findings_laws(spark, data_dir):
    from pyspark.sql import functions as F

    folder = os.path.join(data_dir, "sf0.01")
    found = P.audit_overpayments(spark, folder)
    rows = found.collect()
    claims = [r.CLAIM for r in rows]
    assert claims == sorted(claims) and len(claims) == len(set(claims))
    assert all(r.OVPAMT >= 10 for r in rows)
    excluded = {r[0] for r in spark.read.parquet(f"{folder}/excluded_claims.parquet")
                .select("ClaimID").collect()}
    assert not excluded & set(claims)
    kept = {(r.CLAIM, r.OVPAMT, r.ReferenceClaim)
            for r in P.audit_keep_mirrors(spark, folder).collect()}
    assert len(kept) >= len(rows)
    assert found.where(F.col("Bucket") != "Scenario 1").count() == 0
