"""URL rules against trying every rule on every URL."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from ordersmith.llm.url_rules import judge_urls

RULES = [
    ("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"),
    ("a.b.net", "/es/deep/", "allow"), ("b.net", "/", "allow"), ("b.net", "/", "block"), ("", "/admin", "block"),
    ("org", "", "block"), ("Example.ORG", "/Ok", "allow"), ("x.net", None, None), ("com-x", "/", "block"),
]
HOSTS = ["example.com", "WWW.Example.com", "a.example.com", "com", "notexample.com", "net", "x.net", "a.b.net", "c.a.b.net",
         "b.net", "example.org", "www.example.org", "other.info", "com-x", "y.com-x", "com.net", "a..net", "münchen.com"]
PATHS = ["", "/", "/en/", "/en/page?x=/es/", "/es/deep/er", "/es/#a", "/admin/1", "?q=/en/", "#/en/", "/Ok", "/ok", "/EN/"]
ODD = [None, "", "no scheme", "://", "http://", "mailto:x@example.com", "http:///en/", "a://b.net://x/es/", "http://b.net\n/x"]


def judged(url):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        (len(h) + bool(h) + len(p or ""), len(h), v, h.lower() + (p or "")) for h, p, v in RULES
        if v and (host == h.lower() or not h or host.endswith("." + h.lower())) and path.startswith(p or "")
    ]
    if not fits:
        return host, path, None, "allow"
    *_, verdict, rule = max(fits)
    return host, path, rule, verdict


@pytest.mark.parametrize("partitions", [1, 13])
def test_every_rule_on_every_url(spark, partitions):
    urls = [f"https://{h}{p}" for h in HOSTS for p in PATHS] + ODD + [f"http://a.example.com/en/{i}" for i in range(200)]
    df = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls * 2)], "page_id long, url string, key string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(df, rules).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert found == {i: judged(u) for i, u in enumerate(urls * 2)}


def test_no_rules_and_no_pages(spark):
    df = spark.createDataFrame([(None, "http://a.com/"), (1, None)], "page_id long, url string")
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert [r.verdict for r in judge_urls(df, none, otherwise="block").collect()] == ["block", "block"]
    assert judge_urls(df.where(F.lit(False)), none).collect() == []
