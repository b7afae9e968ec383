"""Components against union-find, sketches against exact answers, and the
risk model's held-out accuracy."""

import os
import random

from pyspark.sql import functions as F

from claimlens.operators.graph import component_sizes, connected_components
from claimlens.operators.risk import claim_labels, in_training_split, score_claims
from claimlens.operators.sketches import (distinct_members_per_provider,
                                          paid_quantiles_per_revenue_code)
from claimlens.plans.analytics import overlap_claim_components


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def root(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = root(a), root(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = {n: root(n) for n in nodes}
    smallest = {}
    for n, r in comps.items():
        smallest[r] = min(smallest.get(r, n), n)
    sizes = {}
    for r in comps.values():
        sizes[r] = sizes.get(r, 0) + 1
    return {n: (smallest[r], sizes[r]) for n, r in comps.items()}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"c{i:03d}" for i in range(300)]
    edges = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(220)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(100, 160)]  # a long chain
    edges += [("c299", "c299")]  # a self-loop only
    df = spark.createDataFrame(edges, "src string, dst string")
    used = sorted({n for e in edges for n in e})
    nodes_df = spark.createDataFrame([(n,) for n in used], "node string")
    got = {r.node: (r.component, r.size)
           for r in component_sizes(connected_components(df, nodes_df)).collect()}
    assert got == union_find(used, [e for e in edges if e[0] != e[1]])


def test_overlap_components_cover_pair_claims(spark, data_dir):
    rows = overlap_claim_components(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert len({r.ClaimID for r in rows}) == len(rows)
    assert all(r.component <= r.ClaimID and r.size >= 1 for r in rows)


def test_distinct_members_within_bound(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.1", "claim_lines.parquet"))
    exact = {r.ProviderID: r.n for r in lines.where(F.col("ProviderID").isNotNull())
             .groupBy("ProviderID").agg(F.countDistinct("MemberID").alias("n")).collect()}
    approx = {r.ProviderID: r.members for r in distinct_members_per_provider(lines).collect()}
    assert set(exact) == set(approx)
    assert all(abs(approx[p] - n) <= 0.05 * max(n, 1) for p, n in exact.items())


def test_quantiles_within_rank_bound(spark, data_dir):
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.01", "claim_lines.parquet"))
    got = {r.Revenue_Code: r for r in paid_quantiles_per_revenue_code(lines).collect()}
    values = {}
    for r in lines.where("Revenue_Code IS NOT NULL AND LinePaid IS NOT NULL") \
            .select("Revenue_Code", "LinePaid").collect():
        values.setdefault(r[0], []).append(float(r[1]))
    assert set(values) == set(got)
    for code, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[code].n == n
        for q, v in ((0.5, got[code].p50), (0.9, got[code].p90), (0.99, got[code].p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            target = -(-int(q * n * 1_000_000) // 1_000_000)
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_risk_model_held_out_auc(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    lines = spark.read.parquet(f"{folder}/claim_lines.parquet")
    prior = spark.read.parquet(f"{folder}/prior_findings.parquet")
    scores = score_claims(lines, prior)
    held = (scores.join(claim_labels(lines, prior), "ClaimID")
            .where(~in_training_split()).select("score", "label").toPandas())
    assert held.score.between(0, 1).all()
    ranks = held.score.rank()
    pos = held.label.sum()
    neg = len(held) - pos
    auc = (ranks[held.label == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)
    assert auc >= 0.6
    assert scores.count() == lines.select("ClaimID").distinct().count()
