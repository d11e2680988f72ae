import random

from firelens.llm.revisits import canonical_url, resolve_revisits

SCHEMA = "record_id long, url string, captured_at long, kind string, headers map<string,string>, digest string"


def resolve(spark, rows):
    from pyspark.sql import functions as F
    table = spark.createDataFrame(rows, SCHEMA).withColumn("captured_at", F.timestamp_seconds("captured_at")).withColumn("extra", F.lit(1))
    return {r.record_id: r for r in resolve_revisits(table.repartition(4)).collect()}


def test_canonical_urls(spark):
    same = ["http://www.Example.com:80/a/?b=2&a=1#top", "https://example.com/a?a=1&b=2", " HTTPS://EXAMPLE.COM:443/a/?a=1&&b=2"]
    rows = spark.createDataFrame([(u,) for u in [*same, "not a url", None, "http://example.com/A"]], "url string")
    got = [r[0] for r in rows.select(canonical_url("url")).collect()]
    assert got == ["example.com/a?a=1&b=2"] * 3 + ["not a url", None, "example.com/A"]


def test_outcomes_and_merged_headers(spark):
    old = {"ETag": '"1"', "Date": "mon", "Content-Length": "9", "etag": "later spelling"}
    got = resolve(spark, [
        (1, "http://a.org/x", 10, "response", old, "d1"),
        (2, "http://www.a.org/x/#f", 20, "revisit", {"etag": 'W/"1"', "date": "tue", "content-length": "0"}, None),
        (3, "http://a.org/x", 30, "revisit", {"etag": '"2"'}, "d1"),
        (4, "http://a.org/x", 40, "revisit", None, "d1"),
        (5, "http://a.org/x", 50, "revisit", {}, None),
        (6, "http://a.org/x", 5, "revisit", {"etag": '"1"'}, None),
        (7, None, 60, "revisit", {"etag": '"1"'}, None),
        (8, "http://a.org/x", None, "revisit", {"etag": '"1"'}, None),
    ])
    assert {k: r.outcome for k, r in got.items()} == {
        1: "response", 2: "resolved", 3: "changed", 4: "resolved", 5: "unverified", 6: "missing", 7: "missing", 8: "missing"}
    assert got[2].payload_id == 1 and got[3].payload_id is None
    assert got[2].headers == {"etag": 'W/"1"', "date": "tue", "content-length": "9"}


def test_hot_address_equals_a_plain_scan(spark):
    rng = random.Random(1)
    rows = [(i, "http://hot.org/" if rng.random() < .7 else f"http://x.org/{rng.randrange(9)}", rng.randrange(400),
             rng.choice(["response", "revisit", "revisit"]), {}, "d") for i in range(1500)]
    got, last = resolve(spark, rows), {}
    for i, url, _, kind, _, _ in sorted(rows, key=lambda r: (r[1], r[2], r[0])):
        if kind == "response":
            last[url] = i
        assert got[i].payload_id == last.get(url)


def test_empty_table(spark):
    assert resolve(spark, []) == {}
