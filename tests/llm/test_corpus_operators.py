"""Corpus operators against brute force and round trips. All texts, pages and vectors are made up for the tests."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lexicount.llm import archives, line_chunks, mixing, neighbours, ngram_join, packing, page_text, quality, sharding, tokens
from lexicount.llm.common import store_uri, word_count
from lexicount.llm.token_files import read_token_files, write_token_files
from lexicount.llm.tokens import tokenizer_path

SCHEMA = "doc_id bigint, text string, source string, size string, position string"


def texts() -> list[str | None]:
    rng = random.Random(4)
    line = lambda n: " ".join(f"w{rng.randrange(4000)}" for _ in range(n))
    base = [line(120) for _ in range(6)]
    near = [b.replace(b.split()[k], "Changed", 1) for b in base[:3] for k in (3, 60)]
    passage = "\n".join(line(20) for _ in range(9))
    return [
        *base, *near, base[0], base[0].upper(), None, "", " \t\n", "one two", "One  two", "a\n\na\n", "é ü\x85x\xa0y 中文",
        f"{line(30)}\n{passage}\n{line(30)}", f"{line(9)}\n{line(7)}\n{passage}", line(3000),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, ("b", "a", None)[k % 3], "x", "y") for k, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def near_groups(given: list[str | None]) -> dict[int, tuple[int, int]]:
    """Each text's number of shingles and the first text of its group, by comparing all pairs."""
    sets = {}
    for k, t in enumerate(given):
        w = (t or "").lower().encode().split()
        sets[k] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    near = [(a, b) for a in sets for b in sets if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in sets:
        for a, b in near:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (len(s), group[k]) for k, s in sets.items()}


def test_near_duplicates_equal_brute_force(docs, none):
    found = {r[0]: (r[1], r[2]) for r in ngram_join.similar_sets(docs).collect()}
    assert found == near_groups(texts())
    assert ngram_join.similar_sets(none).count() == 0


def test_a_much_copied_text_links_with_all_its_longer_variants(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    base = line(104)
    given = [base] * 80 + [f"{base} {line(n)}" for n in (20, 20, 20, 20, 12, 25, 26, 40)]
    found = ngram_join.similar_sets(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"))
    expected = near_groups(given)
    assert [expected[k][1] for k in range(80, 88)] == [0] * 6 + [86, 87]
    assert {r[0]: (r[1], r[2]) for r in found.collect()} == expected


def test_repeated_passages_stay_once(docs, none):
    left = {r["doc_id"]: r for r in line_chunks.remove_repeated_chunks(docs).collect()}
    given = texts()
    assert len(left) == len(given)
    for k, r in left.items():
        if not r["removed_chunks"]:
            assert r["text"] == given[k]
    lines = lambda rows: {x for t in rows for x in (t or "").split("\n")}
    assert lines(r["text"] for r in left.values()) == lines(given)
    assert left[12]["text"] == "" and left[0]["removed_chunks"] == 0
    assert left[22]["removed_chunks"] > 0 and left[21]["removed_chunks"] == 0
    assert line_chunks.remove_repeated_chunks(none).count() == 0


def test_repeated_passages_go_whole(spark):
    rng = random.Random(6)
    line = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    given, expected = [], []
    for shape in [(15,) * 4] * 12 + [(20,) * 9, (12, 3, 3), (2, 3, 1, 4), (60,), (5, 70, 1)]:
        passage, own = "\n".join(map(line, shape)), [line(8) for _ in range(4)]
        given += [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]}\n\n{passage}\n\n{own[3]}"]
        expected += [(given[-2], 0), (f"{own[2]}\n\n{own[3]}", 1)]
    found = line_chunks.remove_repeated_chunks(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string"))
    assert [(r["text"], r["removed_chunks"]) for r in found.orderBy("doc_id").collect()] == expected


def test_mix_comes_near_its_targets(spark, none):
    rng = random.Random(1)
    rows = [(k, None, rng.choice(["a", "b", None]), str(rng.randrange(50)), "") for k in range(900)]
    sized = spark.createDataFrame(rows, SCHEMA).withColumn("size", F.col("size").cast("long"))
    mixed = mixing.mix_sources(sized, mixing.weights_in_turn(sized.select("source"))).collect()
    by = defaultdict(list)
    for r in mixed:
        by[r["source"]].append(r)
        assert 0 <= r["copies"] <= 2
    assert len(mixed) == 900 and set(by) == {"a", "b", None}
    for rs in by.values():
        assert abs(sum(r["copies"] * r["size"] for r in rs) - rs[0]["target"]) <= 50
    total = sum(r["size"] for r in mixed)
    assert sum(rs[0]["target"] for rs in by.values()) == pytest.approx(1.5 * total)
    assert by["a"][0]["target"] == 2 * by["a"][0]["source_size"]
    empty = none.withColumn("size", word_count(F.col("text")))
    assert mixing.mix_sources(empty, mixing.weights_in_turn(empty.select("source"))).count() == 0


def test_shards_are_even_and_gapless(docs, none):
    rows = sharding.deal_by_rows(docs, 5).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts()) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.deal_by_rows(none, 5).count() == 0


def test_equal_texts_share_a_shard(spark):
    counts = {"wide": 260, "big": 90, **{f"g{k}": 2 + k % 9 for k in range(60)}, **{f"s{k}": 1 for k in range(290)}}
    given = [t for t, n in counts.items() for _ in range(n)]
    random.Random(7).shuffle(given)
    found = sharding.deal_by_rows(spark.createDataFrame(list(enumerate(given)), "doc_id long, text string").repartition(5), 8)
    shards, slots = defaultdict(set), defaultdict(list)
    for r in found.collect():
        shards[given[r["doc_id"]]].add(r["shard"])
        slots[r["shard"]].append(r["slot"])
    assert len(shards.pop("wide")) == -(-260 // (len(given) // 8))
    assert all(len(s) == 1 for s in shards.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {len(s) for s in slots.values()} <= {len(given) // 8, len(given) // 8 + 1}


def test_similar_texts_gather_in_even_shards(spark):
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(9000)}"
    given = []
    for k in range(60):
        text = [word() for _ in range(80)]
        # Copies that differ in one word; made up for the test.
        given += [(k, " ".join([*text[:at], word(), *text[at + 1 :]])) for at in rng.sample(range(80), 2 + k % 4)]
    given += [(None, " ".join(word() for _ in range(30))) for _ in range(200)]
    rng.shuffle(given)
    table = spark.createDataFrame([(k, t) for k, (_, t) in enumerate(given)], "doc_id long, text string").repartition(5)
    shards, sizes = defaultdict(set), Counter()
    for r in sharding.deal_by_rows(table, 6).collect():
        shards[given[r["doc_id"]][0]].add(r["shard"])
        sizes[r["shard"]] += 1
    del shards[None]
    assert sum(len(s) == 1 for s in shards.values()) >= 50
    assert max(sizes.values()) - min(sizes.values()) <= 1


def test_admitted_moves_overfill_no_shard():
    rng = random.Random(5)
    for _ in range(200):
        room = [rng.randrange(4) for _ in range(5)]
        moves = [(rng.randrange(1, 9), rng.randrange(1, 6), *rng.sample(range(5), 2), k) for k in range(30)]
        left = list(room)
        made = sharding.admitted(moves, left)
        assert len(set(made)) == len(made) and set(made) <= set(moves)
        for _, size, shard, to, _ in made:
            room[to] -= size
            room[shard] += size
        assert left == room and min(room) >= 0
    assert len(sharding.admitted([(1, 3, 0, 1), (1, 3, 1, 0)], [0, 0])) == 2


def test_token_files_round_trip(spark, docs, tmp_path):
    path = tokenizer_path("word_bpe_49k.json")
    files = write_token_files(docs, f"file://{tmp_path}", path, end_id=2)
    found = {r[0]: tuple(r)[1:] for r in read_token_files(files).collect()}
    own, start = Tokenizer.from_file(path), 0
    for k, t in enumerate(texts()):
        ids = np.array([*own.encode(t or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert found[k] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_packing_holds_every_token_once():
    rng = random.Random(2)
    lengths = [rng.choice([0, 1, 255, 2048, 5000, rng.randrange(3000)]) for _ in range(300)]
    pieces, short = defaultdict(list), 0
    for window, inside in packing.pack(lengths):
        size = sum(p[2] for p in inside)
        assert size <= window
        short += size < window
        for doc, start, length in inside:
            pieces[doc].append((start, length))
    assert short <= 1
    for doc, n in enumerate(lengths):
        at = 0
        for start, length in sorted(pieces[doc]):
            assert start == at
            at += length
        assert at == n


def test_quality_counts_and_cascade(docs, none):
    rows = {r["doc_id"]: r for r in quality.quality_report(docs).collect()}
    assert rows[0]["kept"] and rows[14]["n_words"] == 0 and rows[14]["base_failed"]
    assert (rows[19]["n_words"], rows[19]["n_dup_lines"]) == (2, 1)
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {k for k, r in rows.items() if r["kept"]}
    assert quality.keep_good(none).count() == 0


def test_archives_round_trip(spark):
    chunked = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n"
    long = bytes(random.Random(3).randrange(256) for _ in range(100_000))
    rows = [(1, "http://a.test/", chunked + b"%x\r\n" % len(long) + long + b"\r\n0\r\n\r\n"), (2, None, b"H\r\n\r\nabc"), (3, "u", b"H\r\n\r\nabc"), (4, "u", None)]
    files = archives.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, message binary"))
    found = {r["page_id"]: r for r in archives.read_archives(files).collect()}
    assert bytes(found[1]["payload"]) == long
    assert (found[2]["record_type"], found[2]["refers_to"], found[2]["payload"]) == ("revisit", 3, None)
    assert bytes(found[3]["payload"]) == b"abc" and bytes(found[4]["payload"]) == b""
    assert archives.http_payload(chunked + b"5\r\nabc") is None


def test_page_text(spark):
    menu = "Home News Sport Weather Travel Shop Help About Contact"
    pages = [
        (1, "http://h.test/1", "<nav>x</nav><article><h1>A &amp; B</h1><p>c\n d<b>e</b><aside>no</aside><p>f</article><footer>z"),
        (2, "http://h.test/2", f"<div>{menu}</div><div>first own words</div>"),
        (3, "http://h.test/3", f"<div>{menu}</div><div>second</div><script>var a='<p>'</script>"),
        (4, None, None),
    ]
    found = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "A & B c de f", 2: "first own words", 3: "second", 4: ""}


def test_repeated_words_are_found_on_all_pages_of_a_host(spark):
    rng = random.Random(5)
    lines = [" ".join(rng.choice("abcdefghijklmnop") * 2 for _ in range(rng.randrange(3, 14))) for _ in range(40)]
    pages, own = [], {}
    for k in range(120):
        marked, text = k % 3 > 0, " ".join(rng.choices(lines, k=rng.randrange(5)) + [f"word{k}"] + rng.choices(lines, k=2))
        menu = rng.choice(lines) if marked else ""
        host = f"http://h{k % 2}.test/"
        own[k] = (host, marked, text.split(), menu.split())
        pages.append((k, host + str(k), f"<div>{menu}</div><article>{text}</article>" if marked else f"<div>{text}</div>"))
    table = spark.createDataFrame(pages + pages[:9], "page_id long, url string, html string")
    found = page_text.extract_text(table).collect()
    assert len(found) == 129

    def runs(words):
        return {k: tuple(words[k : k + 8]) for k in range(len(words) - 7)}

    for row in found:
        host, marked, text, _ = own[row["page_id"]]
        others = [v for k, v in own.items() if k != row["page_id"] and v[0] == host]
        template = {r for _, m, t, menu in others for r in runs(menu if m else t).values()}
        anywhere = template | {r for _, _, t, _ in others for r in runs(t).values()}
        gone = set() if marked else {k + j for k, r in runs(text).items() if r in template for j in range(8)}
        repeated = {k + j for k, r in runs(text).items() if r in anywhere for j in range(8)}
        assert row["text"] == " ".join(w for k, w in enumerate(text) if k not in gone)
        assert row["n_repeated"] == len(repeated - gone)
    assert any(r["n_repeated"] for r in found if own[r["page_id"]][1])


@pytest.mark.parametrize("page, text", [
    ('<article><p class="ad">no<p>a</p><ul><li class="share">no<li>b</ul>c <span class="advert">no <span>no</span></span>d</article>', "a b c d"),
    ('<main class="has-sidebar">a</main>', "a"), ('<div class="content no-sidebar"><article>a</article></div>', "a"),
    ('<article class="post share-price">a<section id="comments"><article>no</article></section></article>', "a"),
    ('<article>a<article class="comment">no</article>b<div class="cookie-banner x">no</div></article><p>no', "a b"),
    ('<article><p class="ad">no<div>a</div><table><tr><td class=sponsored>no<td>b</table></article>', "a b"),
    ('<article>a<span class="ad">no<p>no</article>', "a"), ("<article></article>", ""),
])
def test_what_belongs_to_an_article(page, text):
    assert " ".join(page_text.page_blocks(page)[0]) == text


def test_small_tables_are_searched_exactly(spark):
    x = np.random.default_rng(0).normal(size=(60, 4)).astype("float32")
    x[7] = x[3]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(90, None), (91, [0.0] * 4), (92, [float("nan")] * 4), (93, [None] * 4)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, table.where("vec_id in (3, 20, 90)"), 5).orderBy("query_id", "rank").collect()
    x = x.astype(float)
    for q in (3, 20):
        far = np.sqrt(((x - x[q]) ** 2).sum(1))
        far[q] = np.inf
        assert [r["vec_id"] for r in found if r["query_id"] == q] == np.lexsort((np.arange(60), far))[:5].tolist()
    assert {r["query_id"] for r in found} == {3, 20}


def test_learned_parts_find_the_nearest(spark):
    rng = np.random.default_rng(6)
    x = (rng.normal(size=(40, 16))[rng.integers(0, 40, 8000)] * 2 + rng.normal(size=(8000, 16))).astype("float32")
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<float>")
    router, probes = neighbours.fit_router(table, len(x))
    assert router is not None and probes < len(np.unique(router(x.astype(float)).argmax(1)))
    found = defaultdict(set)
    for r in neighbours.nearest_vectors(table, table.where("vec_id % 40 = 0")).collect():
        found[r["query_id"]].add(r["vec_id"])
    x, right = x.astype(float), 0
    for q in range(0, len(x), 40):
        far = ((x - x[q]) ** 2).sum(1)
        far[q] = np.inf
        right += len(found[q] & set(np.argsort(far)[:10].tolist()))
    assert right >= 0.9 * 10 * len(found) and len(found) == 200


def test_encoder_keeps_ids_right_when_its_cache_is_full(monkeypatch):
    monkeypatch.setattr(tokens, "CACHED_WORDS", 20)
    path = tokenizer_path("byte_bpe_50k.json")
    own, encoder = Tokenizer.from_file(path), tokens.TextEncoder(path, 1)
    for k in range(12):
        texts = [f"word{k} again, and x{k * k}!  {k}\n", None, "", f"naïve {'ab' * k}... again,"]
        expected = [[*own.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
        assert [x.tolist() for x in encoder.encode(texts)] == expected
        assert len(encoder.words) < 60


@pytest.mark.parametrize("name, kind", [("byte_bpe_50k.json", tokens.ByteEncoder), ("byte_bpe_50k.json", tokens.TextEncoder), ("word_bpe_49k.json", tokens.TextEncoder)])
def test_encoders_give_the_ids_of_the_library(name, kind):
    path, rng = tokenizer_path(name), random.Random(3)
    own, encoder = Tokenizer.from_file(path), kind(path, 1)
    parts = ["a", "The", " ", "  ", "\n", "\t", "é", "中", "'s", "23", "<|endoftext|>", "\x85", "\x1c", "?!", "\U0001f600", "é", "\xa0", "Ing"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(3000)]
    texts += ["ab" * 50_000, "=-" * 50_000, "hello " * 50_000, " " * 50_000]
    expected = [[*x.ids, 1] for x in own.encode_batch(texts, add_special_tokens=False)]
    found = [x.tolist() for x in encoder.encode(texts)]
    assert [t for t, a, b in zip(texts, found, expected) if a != b] == []


def test_stores_are_named_as_their_client_names_them():
    assert [store_uri(p) for p in ("s3a://b/x", "s3n://b", "hdfs://h/x", "file:///x", "/x")] == ["s3://b/x", "s3://b", "hdfs://h/x", "file:///x", "/x"]


def test_plain_words_skip_the_files_normalizer():
    path, rng = tokenizer_path("word_bpe_49k.json"), random.Random(4)
    letters = [c for c in map(chr, range(0x41, 0x250)) if c.isalpha()]
    texts = [" ".join("".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(9)) for _ in range(500)]
    expected = [[*x.ids, 1] for x in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = tokens.TextEncoder(path, 1)
    assert [x.tolist() for x in encoder.encode(texts)] == expected
    encoder.tokenizer = None
    assert len(encoder.encode(["Seldom written Wörter"])[0]) > 3
