"""Keyword matching rules: case folding, tokens, consuming and plain counts."""

from __future__ import annotations

import random

import pytest
from line_tables import lines_df
from hypothesis import given, settings
from hypothesis import strategies as st

import model
from lexicount.functions.consuming import consume
from lexicount.functions.finder import KeywordFinder
from lexicount.operators.counts import keyword_counts, keyword_counts_all_lists
from lexicount.operators.tokens import filter_keyword_tokens, join_keyword_table, lowercase_tokens, match_keywords

CIVICS = ["education", "politics", "sports", "agriculture"]

# Each case: text, consuming counts, plain counts.
CASES = [
    ("Educational transports", {"education": 1, "sports": 1}, {"education": 1, "sports": 1}),
    ("sports/SPORTS#sports", {"sports": 3}, {"sports": 3}),
    ("spo rts", {}, {}),
    ("", {}, {}),
    ("sportsports", {"sports": 1}, {"sports": 1}),
    ("politicsports", {"politics": 1}, {"politics": 1, "sports": 1}),
    ("agricultureducation", {"education": 1}, {"agriculture": 1, "education": 1}),
    ("sposportsrts", {"sports": 2}, {"sports": 1}),
    ("spoeducationrts", {"education": 1, "sports": 1}, {"education": 1}),
    ("edusportscation", {"sports": 1}, {"sports": 1}),
    ("sposportsrtsportss", {"sports": 2}, {"sports": 2}),
    ("sportsport", {"sports": 1}, {"sports": 1}),
]


def _counts(spark, text, keywords, consuming):
    df = lines_df(spark, [("d", 0, text)])
    return {r.keyword: r.n for r in keyword_counts(df, keywords, consuming).collect()}


@pytest.mark.parametrize("text,consuming,plain", CASES)
def test_hand_made_cases(spark, text, consuming, plain):
    assert _counts(spark, text, CIVICS, True) == consuming
    assert _counts(spark, text, CIVICS, False) == plain


def test_null_line_has_no_hits(spark):
    df = lines_df(spark, [("d", 0, None), ("d", 1, "sports")])
    assert {r.keyword: r.n for r in keyword_counts(df, CIVICS).collect()} == {"sports": 1}


def test_only_five_delimiters_split_tokens(spark):
    # Vertical tab and no-break space join tokens, so 'spo\vrts' has no hit,
    # but 'poli' + VT + 'ticsports' is one token holding 'sports'.
    text = "spo\u000brts edu cation sp\tor\fts a\rb politics\u000bsports"
    assert _counts(spark, text, CIVICS, True) == {"politics": 1, "sports": 1}


def test_dotted_capital_i_folds_to_two_characters(spark):
    # 'İL' lower-cases to 'i' + U+0307 + 'l', which holds the keyword 'i̇l'.
    assert _counts(spark, "İLÇE", ["i̇l"], True) == {"i̇l": 1}
    assert _counts(spark, "ILCE", ["i̇l"], True) == {}


def test_regex_characters_are_literal(spark):
    text = "c++ and (politics) and a.b axb sports|politics"
    got = _counts(spark, text, ["c++", "(politics)", "a.b", "sports|politics"], True)
    assert got == {"c++": 1, "(politics)": 1, "a.b": 1, "sports|politics": 1}


def test_copies_of_a_line_count_once(spark):
    df = lines_df(spark, [("d", 0, "sports"), ("d", 0, "sports"), ("d", 7, "sports")])
    assert {r.keyword: r.n for r in keyword_counts(df, CIVICS).collect()} == {"sports": 2}


def test_crlf_line_end_is_a_delimiter(spark):
    assert _counts(spark, "xsports\r", CIVICS, True) == {"sports": 1}


alphabet = st.text(alphabet="ab ", min_size=0, max_size=40)


@settings(max_examples=40, deadline=None)
@given(texts=st.lists(alphabet, min_size=1, max_size=6))
def test_consuming_counts_match_python_loop(spark, texts):
    keywords = ["ab", "ba", "aab", "b"]
    rows = [("d%d" % (i % 2), i, t) for i, t in enumerate(texts)]
    got = {(r.doc_id, r.keyword): r.n for r in keyword_counts(lines_df(spark, rows), keywords).collect()}
    exp = model.document_counts([(d, o, t) for d, o, t in rows], keywords)
    assert got == exp


@settings(max_examples=25, deadline=None)
@given(texts=st.lists(alphabet, min_size=1, max_size=6))
def test_plain_counts_match_python_count(spark, texts):
    keywords = ["ab", "aa", "bab"]
    rows = [("d", i, t) for i, t in enumerate(texts)]
    got = {(r.doc_id, r.keyword): r.n for r in keyword_counts(lines_df(spark, rows), keywords, False).collect()}
    exp = model.document_counts(rows, keywords, consuming=False)
    assert got == exp


def test_lists_consume_on_their_own(spark):
    lists = {1: ["sports"], 2: ["port", "sports"], 3: ["politics"]}
    df = lines_df(spark, [("d", 0, "transports politics")])
    got = keyword_counts_all_lists(df, lists).collect()
    assert sorted(map(tuple, got)) == [(1, "d", "sports", 1), (2, "d", "port", 1), (3, "d", "politics", 1)]


def test_matches_by_token(spark):
    df = lines_df(spark, [("d", 0, "none sposportsrts"), ("d", 9, "Politicsports")])
    got = match_keywords(df, CIVICS).collect()
    assert sorted(map(tuple, got)) == [("d", 0, 2, "sports", 2), ("d", 9, 1, "politics", 1)]


def test_keyword_table(spark):
    df = lines_df(spark, [("d", 0, "a There"), ("d", 0, "a There"), ("d", 8, "herehere"), ("d", 20, None)])
    table = spark.createDataFrame([("ther",), ("ere",), ("here",), ("here",)], "keyword string")
    got = join_keyword_table(df, table).collect()
    assert sorted(map(tuple, got)) == [
        ("d", 0, 2, "ere"), ("d", 0, 2, "here"), ("d", 0, 2, "ther"), ("d", 8, 1, "ere"), ("d", 8, 1, "here"),
    ]


@settings(max_examples=2000, deadline=None)
@given(
    token=st.text(alphabet="abé中", max_size=60),
    keywords=st.lists(st.text(alphabet="abé中", min_size=1, max_size=4), min_size=1, max_size=4, unique=True),
)
def test_one_pass_finds_what_repeated_deletion_finds(token, keywords):
    found = consume(token, KeywordFinder(tuple(keywords)))
    assert [found.get(i, 0) for i in range(len(keywords))] == model.consume_token(token, keywords)


def test_very_long_token(spark):
    # Every deletion joins the halves of the next hit.
    lines = lines_df(spark, [("d", 0, "spo" * 12_000 + "rts" * 12_000 + " sports,politics")])
    assert [r.n for r in keyword_counts(lines, ["sports"]).collect()] == [12_001]
    matches = match_keywords(lines, ["sports", "politics"]).collect()
    assert sorted((r.token_no, r.keyword, r.n) for r in matches) == [(1, "sports", 12_000), (2, "politics", 1), (2, "sports", 1)]


def test_fifty_thousand_keywords_count_like_their_parts(spark):
    dice = random.Random(3)
    word = lambda n: "".join(dice.choice("abcdef") for _ in range(n))
    keywords = list(dict.fromkeys(word(dice.randrange(4, 9)) for _ in range(60_000)))[:50_000]
    texts = [("d%d" % (i % 3), i, " ".join(word(30) for _ in range(20))) for i in range(30)]
    lines = lines_df(spark, texts)
    for consuming in (True, False):
        found = {(r.doc_id, r.keyword): r.n for r in keyword_counts(lines, keywords, consuming).collect()}
        assert found == model.document_counts(texts, keywords, consuming)
    tokens = {(r.doc_id, r.byte_offset, r.token_no): r.token for r in filter_keyword_tokens(lines, keywords).collect()}
    held = {(d, o, n, k) for (d, o, n), t in tokens.items() for k in keywords if k in t}
    table = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    assert {tuple(r) for r in join_keyword_table(lines, table).collect()} == held


def test_lower_cased_tokens(spark):
    scanned = lines_df(spark, [("d", 0, "İstanbul\tSPORTS. ǅ"), ("d", 5, None), ("e", 0, "\u000bΣΑΣ ")]).withColumnRenamed("line", "text")
    assert sorted(map(tuple, lowercase_tokens(scanned).collect())) == [
        ("d", 0, 1, "i\u0307stanbul"), ("d", 0, 2, "sports."), ("d", 0, 3, "ǆ"), ("e", 0, 1, "\u000bσας"),
    ]
