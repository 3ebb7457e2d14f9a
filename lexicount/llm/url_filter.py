"""URL filtering by rules and listed hosts, looked up in cascades of Bloom filters.

A cascade answers exactly for a known universe of keys. Its first level holds
the listed keys, the second the other keys of the universe that pass the first
by mistake, the third the listed keys that pass the second, and so on until no
mistake is left. Pages are judged where they lie: nothing is joined or shuffled
but the distinct keys, once, while a cascade is built.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from math import ceil, log2
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.common import saved
from lexicount.sources.tables import read_table

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SPAM_WORDS = ("betting", "casino", "jackpot", "payday", "pills", "poker", "porn", "spam", "viagra", "warez", "xxx")
"""A host with one of these words between its dots and hyphens is listed."""


def _places(key: Column, level: int, lookups: int, n_words: int) -> list[Column]:
    """Where a key stands in a filter: for each lookup a word and four bits of it."""
    places = []
    for i in range(lookups):
        h = F.xxhash64(key, F.lit(level), F.lit(i))
        bits = [F.shiftrightunsigned(h, 6 * j).bitwiseAND(63).cast("int") for j in range(4)]
        mask = reduce(Column.bitwiseOR, [F.call_function("shiftleft", F.lit(1).cast("long"), bit) for bit in bits])
        places.append(F.struct((F.shiftrightunsigned(h, 24) % n_words).cast("int").alias("word"), mask.alias("bits")))
    return places


def _bloom_filter(keys: DataFrame, level: int, n: int, others: int) -> Callable[[Column], Column]:
    """A test that all ``n`` keys pass, and hardly more than ``n`` of the ``others``.

    The filter takes about ``1.5 * log2(others / n)`` bits a key, so its size
    depends on the list and hardly on the corpus: about 3 MB for a million
    listed keys among 10 billion.
    """
    lookups = max(1, ceil(log2(max(1, others) / n) / 4))
    n_words = ceil(6 * lookups * n / 64)
    words = keys.select(F.inline(F.array(*_places(F.col("key"), level, lookups, n_words))))
    words = words.union(keys.sparkSession.range(n_words).select(F.col("id").cast("int"), F.lit(0).cast("long")))
    words = words.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    row = words.agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")).select(F.col("words.bits").alias("words"))
    table = saved(row, "url_filter").scalar()

    def passes(key: Column) -> Column:
        found = _places(key, level, lookups, n_words)
        return reduce(and_, [F.get(table, p["word"]).bitwiseAND(p["bits"]) == p["bits"] for p in found])

    return passes


def cascade(keys: DataFrame) -> Callable[[Column], Column]:
    """A test for the listed ones among ``keys``, which holds each ``key`` of the universe once and whether it is ``listed``.

    It is exact for these keys; for any others it may err. Null is not listed.
    """
    left, levels = saved(keys.where("key is not null").select("key", "listed"), "url_filter"), []
    while True:
        listed = len(levels) % 2 == 0
        sizes = left.agg(F.count_if(F.col("listed") == listed), F.count_if(F.col("listed") != listed)).first()
        if not sizes[0]:
            break
        passes = _bloom_filter(left.where(F.col("listed") == listed), len(levels), *sizes)
        levels.append(passes)
        left = left.where((F.col("listed") == listed) | passes(F.col("key")))

    def test(key: Column) -> Column:
        found = F.lit(len(levels) % 2 == 1)
        for i in reversed(range(len(levels))):
            found = F.when(levels[i](key), found).otherwise(F.lit(i % 2 == 1))
        return F.coalesce(key.isNotNull() & found, F.lit(False))

    return test


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host in lower case (A to Z only) and the path; both are empty without '://' and for null."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)\z", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, spam_words: Sequence[str] = SPAM_WORDS) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``url``; columns of these names are replaced.

    ``rules`` holds ``host``, ``path`` and ``verdict`` ('allow' or 'block'). A
    rule fits its host and all subdomains of it if the page's path starts with
    the rule's. The longest fitting rule wins, ties go to the longer host, and
    of repeated rules 'block' wins. Where none fits, pages of hosts named with a
    spam word are blocked and all others allowed, also those with a null or
    broken url. Repeated pages are judged alike, and an empty table stays empty.

    A url has one key for each shape of rule, that is the number of its host's
    labels and its path's length, so the work for a page grows with the shapes
    in the list, not with its rules.
    """
    host, path = host_and_path(F.col("url"))
    pages = pages.withColumns({"host": host, "path": path})
    rules = rules.select(F.concat("host", "path").alias("key"), F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("chars"), "verdict")
    shapes = [(r.labels, r.chars) for r in rules.select("labels", "chars").distinct().orderBy("labels", "chars").collect()]
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, chars)) for labels, chars in shapes]

    universe = pages.select("host", "path").distinct().select(F.explode(F.array(*keys)).alias("key")) if keys else rules.select("key")
    marked = universe.distinct().select("key", F.lit(None).cast("string").alias("verdict")).union(rules.select("key", "verdict"))
    marked = saved(marked.groupBy("key").agg(F.max("verdict").alias("verdict")), "url_filter")
    has_rule = cascade(marked.select("key", F.col("verdict").isNotNull().alias("listed")))
    blocks = cascade(marked.where("verdict is not null").select("key", (F.col("verdict") == "block").alias("listed")))
    hosts = pages.select(F.col("host").alias("key")).distinct()
    is_spam = cascade(hosts.withColumn("listed", F.arrays_overlap(F.split("key", "[.-]"), F.array(*map(F.lit, spam_words)))))

    fitting = [F.when(has_rule(k), F.struct(F.length(k).alias("size"), F.instr(k, "/").alias("host_size"), k.alias("key"))) for k in keys]
    rule = F.array_max(F.array(*fitting))["key"] if fitting else F.lit(None).cast("string")
    judged = pages.withColumn("rule", rule)
    blocked = F.when(F.col("rule").isNotNull(), blocks(F.col("rule"))).otherwise(is_spam(F.col("host")))
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))


def rule_table(spark: SparkSession, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """``(host, path, verdict)`` rows from a short list."""
    rows = [F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in rules]
    return spark.range(1).select(F.inline(F.array(*rows)))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages' hosts, paths, rules and verdicts."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    return judge_urls(pages, rule_table(spark, RULES)).select("page_id", "host", "path", "rule", "verdict")
