from reckon.sources.feeds import BAD_NUMBER, TOO_FEW_FIELDS, parse_lines, typed_rows

# Order lines made up for the test, covering each parse rule.
LINES = [
    ("o1,p1,12", ("o1", "p1", 12, None)),
    ("o1,p1,+12,extra", ("o1", "p1", 12, None)),
    ("o1,,12", ("o1", "", 12, None)),
    (",p1,12", ("", "p1", 12, None)),
    ("o1,p1,-7\r", ("o1", "p1", -7, None)),
    ("o1,p1,12,,", ("o1", "p1", 12, None)),
    ("\ufeffo1,p1,12", ("\ufeffo1", "p1", 12, None)),
    ("o1,p1", (None, None, None, TOO_FEW_FIELDS)),
    ("o1,p1,", (None, None, None, TOO_FEW_FIELDS)),
    ("", (None, None, None, TOO_FEW_FIELDS)),
    (",,,", (None, None, None, TOO_FEW_FIELDS)),
    ("o1,p1, 12", (None, None, None, BAD_NUMBER)),
    ("o1,p1,12.0", (None, None, None, BAD_NUMBER)),
    ("o1,p1,9223372036854775808", (None, None, None, BAD_NUMBER)),
    ("o1,p1,-9223372036854775808", ("o1", "p1", -9223372036854775808, None)),
    ('"o,1",p1,12', (None, None, None, BAD_NUMBER)),
    ("o1,p1,12\r\r", (None, None, None, BAD_NUMBER)),
    ("orderNo,payOrderNo,eventTime", (None, None, None, BAD_NUMBER)),
]


def test_parse_rules(spark):
    df = spark.createDataFrame([(i, v) for i, (v, _) in enumerate(LINES)], "line_no int, value string")
    parsed = {r["line_no"]: r for r in parse_lines(df, ["line_no"]).collect()}
    for i, (_, (a, b, t, reason)) in enumerate(LINES):
        r = parsed[i]
        assert r["reason"] == reason, LINES[i]
        if reason is None:
            assert (r["f1"], r["f2"], r["number"]) == (a, b, t), LINES[i]


def test_typed_rows_use_the_feed_schema(spark):
    df = spark.createDataFrame([(1, "p9,wechat,5"), (2, "bad")], "line_no int, value string")
    rows = typed_rows(parse_lines(df, ["line_no"]), "receipt", ["line_no"]).collect()
    assert [tuple(r) for r in rows] == [(1, "p9", "wechat", 5)]


def test_shared_clock_follows_the_slower_feed(spark):
    from reckon.operators.profiles import behind_shared_clock
    start = 1_772_409_600
    # (side, event time after the start, arrival second); the row of second 4 has a time far in the future
    rows = [("order", 100, 0), ("order", 10, 1), ("receipt", 50, 2), ("order", 40, 3), ("order", 10**12, 4),
            ("receipt", 60, 4), ("receipt", 55, 4), ("order", 59, 65), ("receipt", 60, 66)]
    feeds = spark.createDataFrame([(s, f"p{i}", start + t, a) for i, (s, t, a) in enumerate(rows)],
                                  "side string, pay_order_no string, event_time long, at long") \
        .selectExpr("side", "pay_order_no", "event_time", "timestamp_seconds(at) AS arrived_at")
    found = behind_shared_clock(feeds).select("pay_order_no", "clock_time", "behind_seconds").collect()
    assert sorted(map(tuple, found)) == [("p3", start + 50, 10), ("p7", start + 60, 1)]
