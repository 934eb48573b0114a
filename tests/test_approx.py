"""Approximate jobs against exact counts, within their stated error."""

from __future__ import annotations

from conftest import duck_over, sql_rows
from fleetlens.plans import fleet, timeliness


def _by_key(rows, nkeys):
    return {r[:nkeys]: r[nkeys:] for r in rows}


def test_distinct_estimates_within_five_percent(spark, medium_folder):
    con = duck_over(medium_folder)
    for job, sql in [
        (fleet.approx_distinct_vehicles_sold, fleet.APPROX_DISTINCT_VEHICLES_SOLD_SQL),
        (fleet.approx_distinct_owners, fleet.APPROX_DISTINCT_OWNERS_SQL),
    ]:
        exact = _by_key(sql_rows(con, sql)[1], 2)
        got = _by_key([tuple(r) for r in job(spark, medium_folder).collect()], 2)
        assert set(got) == set(exact)
        for key, (n,) in exact.items():
            assert abs(got[key][0] - n) <= 0.05 * n, key


def test_top_owners(spark, odd_folder):
    sale = spark.read.parquet(f"{odd_folder}/sale_record.parquet").where("owner_id is not null")
    total = sale.count()
    counts = {r["owner_id"]: r["count"] for r in sale.groupBy("owner_id").count().collect()}
    got = {r["owner_id"]: r["sale_rows"] for r in fleet.approx_top_owners(spark, odd_folder).collect()}
    for owner, n in counts.items():
        if n >= 0.01 * total:
            assert owner in got
        if n < 0.005 * total:
            assert owner not in got
    for owner, n in got.items():
        assert abs(n - counts[owner]) <= 0.005 * total


def test_lag_quantiles_within_one_percent_of_rank(spark, odd_folder):
    lags = timeliness.reported_event_lags(spark, odd_folder)
    groups = {}
    for r in lags.collect():
        groups.setdefault((r["source"], r["event_date"].year), []).append(r["lag_days"])
    for r in timeliness.approx_lag_quantiles(spark, odd_folder).collect():
        values = sorted(groups[(r["source"], r["year"])])
        n = len(values)
        assert r["rows"] == n
        for q, got in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, (r, q)
            target = q * n
            assert min(abs(k - target) for k in ranks) <= max(0.01 * n, 1), (r, q)
