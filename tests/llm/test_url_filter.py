"""Bloom cascades and URL verdicts against plain membership and a plain reading of the rules."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from lexicount.llm.url_filter import RULES, SPAM_WORDS, cascade, judge_urls, rule_table


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(30_000).select(F.concat(F.lit("host"), "id").alias("key"), (F.col("id") % 37 == 0).alias("listed"))
    listed = cascade(keys)
    assert keys.where(listed(F.col("key")) != F.col("listed")).count() == 0
    assert keys.where("listed").where(listed(F.lit(None).cast("string"))).count() == 0


def test_cascade_without_listed_or_other_keys(spark):
    keys = spark.range(50).select(F.col("id").cast("string").alias("key"))
    for value in (True, False):
        listed = cascade(keys.withColumn("listed", F.lit(value)))
        assert keys.where(listed(F.col("key")) == F.lit(value)).count() == 50


def _judged(url: str | None, rules) -> tuple:
    host = path = ""
    if url is not None and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest).group()
        path = re.match(r"[^?#]*", rest[len(host) :]).group()
        host = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    rule, verdict = max(fits)[2:] if fits else (None, "block" if set(re.split("[.-]", host)) & set(SPAM_WORDS) else "allow")
    return host, path, rule, verdict


URLS = [
    None, "", "no scheme.com/", "http://", "http://com", "http://com/", "https://COM/x", "http://a.com?x=/en/", "http://example.com/en/1",
    "http://www.example.com/en/1?q#f", "http://x.www.example.com/en/", "http://notexample.com/en/", "http://a.net/es/x", "http://net/fr/",
    "http://a.net/de/", "http://Spam-farm.example.org/en/", "http://antispam.example.org/", "a://b://c.com/", "http://É.com/en/\n/x",
    "http://example.com:80/en/", "http://u@example.com/en/", "http://a.com/" + "x" * 200_000, "http://" + "a." * 5000 + "com/",
]


def test_verdicts_follow_the_longest_rule(spark):
    rows = [(i, u, "kept", "lost") for i, u in enumerate(URLS * 2)]
    pages = spark.createDataFrame(rows, "page_id int, url string, key string, rule string")
    for rules in ([*RULES, ("com", "", "block"), ("example.com", "/e", "allow")], []):
        table = rule_table(spark, rules) if rules else rule_table(spark, RULES).limit(0)
        found = judge_urls(pages, table).collect()
        assert len(found) == len(rows)
        for r in found:
            assert (r.host, r.path, r.rule, r.verdict) == _judged(rows[r.page_id][1], rules)
            assert r.key == "kept"


def test_no_pages(spark):
    assert judge_urls(spark.createDataFrame([], "page_id int, url string"), rule_table(spark, RULES)).count() == 0
