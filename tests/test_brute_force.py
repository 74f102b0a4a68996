"""Jobs without reference SQL, checked against brute-force Python over the same rows."""

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from carelake.plans import  network, providers, sketches
from carelake.plans.inputs import claim_lines, conformed


def _luhn_ok(npi):
    digits = [int(c) for c in "80840" + npi[:9]]
    total = 0
    for i, d in enumerate(reversed(digits)):
        if i % 2 == 0:
            d *= 2
            if d > 9:
                d -= 9
        total += d
    return (10 - total % 10) % 10 == int(npi[9])


def test_npi_validation(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = {r["provider_key"]: r["reason"] for r in providers.provider_npi_validation(spark, folder).collect()}
    expected = {}
    for r in conformed(spark, folder, "provider").select("provider_key", "national_provider_id").collect():
        npi = (r[1] or "").strip()
        if not npi:
            expected[r[0]] = "missing"
        elif not re.fullmatch(r"[0-9]{10}", npi):
            expected[r[0]] = "format"
        elif not _luhn_ok(npi):
            expected[r[0]] = "check_digit"
    assert got == expected and "check_digit" in got.values()


def test_distinct_members_estimate_within_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = claim_lines(spark, folder)
    exact = {(r[0], r[1]): r[2] for r in lines.groupBy("client_id", F.year("service_from_date")).agg(
        F.count_distinct("health_token_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in sketches.approx_distinct_members_by_client(spark, folder).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (2 if n < 40 else 0.05 * n)


def test_quantiles_within_rank_error(spark, data_root):
    folder = f"{data_root}/sf0.1"
    values = defaultdict(list)
    for r in claim_lines(spark, folder).where("paid_amount IS NOT NULL").select("claim_type", "paid_amount").collect():
        values[r[0]].append(r[1])
    for r in sketches.approx_paid_quantiles_by_claim_type(spark, folder).collect():
        vals = sorted(values[r["claim_type"]])
        n = len(vals)
        assert r["lines"] == n
        for q, name in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.99, "p99")):
            target = max(1, int(np.ceil(q * n)))
            ranks = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_heavy_hitters(spark, data_root):
    folder = f"{data_root}/sf0.1"
    lines = claim_lines(spark, folder)
    total = lines.count()
    exact = {r[0]: r[1] for r in lines.groupBy("rendering_provider_id").count().collect() if r[0] is not None}
    got = {r[0]: r[1] for r in sketches.heavy_hitter_providers(spark, folder).collect()}
    for p, n in exact.items():
        if n >= 0.01 * total:
            assert got[p] == n
        if n < 0.009 * total:
            assert p not in got
    assert 7000000000 in got


def test_pagerank_matches_power_iteration(spark, odd):
    edges = network.referral_edges(claim_lines(spark, odd)).collect()
    nodes = sorted({e[0] for e in edges} | {e[1] for e in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for s, d, wt in edges:
        w[idx[s], idx[d]] += wt
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        dangling = rank[out == 0].sum()
        flow = (rank[out > 0] / out[out > 0]) @ w[out > 0]
        rank = (1 - 0.85) / n + 0.85 * (flow + dangling / n)
    got = {r[0]: r[1] for r in network.referral_network_rank(spark, odd).collect()}
    assert len(got) == n
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for node, i in idx.items():
        assert abs(got[node] - rank[i]) < 1e-9
