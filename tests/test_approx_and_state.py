"""Jobs without an exact statement: bounds against exact answers, and definitions."""

import collections
import math
import os

import pytest
from pyspark.sql import functions as F

from reckon.functions.times import utc_day
from reckon.plans import feed_health, incremental, key_groups, payments, text_feeds
from reckon.sources.tables import pay_orders, text_lines


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.001")


def _within(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 2)


def test_distinct_payment_keys_within_bound(spark, sf01):
    approx = {(r["side"], r["day"]): r["approx_keys"]
              for r in feed_health.distinct_payment_keys_approx(spark, sf01)
              .select("side", F.unix_date("day").alias("day"), "approx_keys").collect()}
    exact = {(r["side"], r["day"]): r["n"] for r in feed_health.feeds(spark, sf01)
             .groupBy("side", F.unix_date(utc_day(F.col("event_time"))).alias("day"))
             .agg(F.count_distinct("pay_order_no").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_distinct_words_per_hour_within_bound(spark, sf01):
    got = {r["window_start"]: r for r in text_feeds.distinct_words_per_window_approx(spark, sf01).collect()}
    toks = text_feeds.tokenize(spark, sf01).join(text_lines(spark, sf01).select("line_id", "received_at"),
                                                 "line_id")
    hour = (F.floor(F.unix_micros("received_at") / 3_600_000_000) * 3600).alias("h")
    exact = {r["h"]: r for r in toks.groupBy(hour).agg(F.count(F.lit(1)).alias("tokens"),
                                                         F.count_distinct("token").alias("words")).collect()}
    assert got.keys() == exact.keys()
    for h, r in exact.items():
        assert got[h]["tokens"] == r["tokens"]
        assert _within(got[h]["approx_words"], r["words"])


def test_latency_quantiles_within_rank_error(spark, sf01):
    matched = payments.reconcile(spark, sf01).where(F.col("status") == "matched")
    lat = collections.defaultdict(list)
    for r in matched.select("channel_code", (F.col("receipt_time") - F.col("order_time")).alias("l")).collect():
        lat[r["channel_code"]].append(r["l"])
    for r in payments.match_latency_quantiles_approx(spark, sf01).collect():
        values = lat[r["channel_code"]]
        assert r["pairs"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in values
            assert sum(x < v for x in values) <= (q + 0.01) * len(values)
            assert sum(x <= v for x in values) >= (q - 0.01) * len(values)


def test_audit_sample_is_a_reproducible_subset(spark, sf01):
    matched = collections.Counter(tuple(r) for r in payments.reconcile(spark, sf01)
                                  .where(F.col("status") == "matched").collect())
    n = sum(matched.values())
    first = collections.Counter(tuple(r) for r in payments.reconcile_audit_sample(spark, sf01).collect())
    again = collections.Counter(tuple(r) for r in payments.reconcile_audit_sample(spark, sf01).collect())
    assert first == again
    assert not (first - matched)
    k = sum(first.values())
    assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_payment_key_groups_match_union_find(spark, sf001):
    rows = [(r["order_no"], r["pay_order_no"]) for r in pay_orders(spark, sf001).collect()
            if r["order_no"] and r["pay_order_no"]]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, p in rows:
        a, b = find(("o", o)), find(("p", p))
        if a != b:
            parent[a] = b
    groups = collections.defaultdict(lambda: [set(), set(), 0])
    for o, p in rows:
        g = groups[find(("o", o))]
        g[0].add(o)
        g[1].add(p)
        g[2] += 1
    want = {min(g[0]): (len(g[0]), len(g[1]), g[2]) for g in groups.values() if len(g[0]) + len(g[1]) >= 3}
    got = {r["group_id"]: (r["order_numbers"], r["payment_numbers"], r["order_rows"])
           for r in key_groups.payment_key_groups(spark, sf001).collect()}
    assert got == want


def test_open_payments_table_holds_the_final_waiting_records(spark, sf001):
    detail = payments.payment_detail(spark, sf001)
    want = collections.Counter(
        tuple(r) for r in detail.where(F.col("status").startswith("unmatched")
                                       & F.col("pay_order_no").isNotNull() & F.col("event_time").isNotNull())
        .select("pay_order_no", "side", "order_no", "channel_code", "event_time").collect())
    got = collections.Counter(tuple(r) for r in incremental.open_payments_upsert(spark, sf001).collect())
    assert got == want
    assert max(collections.Counter(k[0] for k in got.elements()).values()) == 1
