"""Operators that compare or distribute texts. All rows are made up for these tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from delaylens.llm.decontamination import allowed_edits, benchmark_matches, without_benchmark_items
from delaylens.llm.mixing import mix_sources
from delaylens.llm.near_duplicates import _shingle_counts, near_duplicate_components, without_near_duplicates
from delaylens.llm.ring_shards import assign_shards
from delaylens.llm.storage import row_key
from delaylens.llm.url_filter import UrlRule, judge_urls
from delaylens.llm.web_archive import archive_folder, as_arrow_uri, read_archive, write_archive

DOCS = "doc_id long, text string, source string, Shard string"


def _text(seed: int, n: int = 120) -> list[str]:
    dice = random.Random(seed)
    return ["".join(dice.choices("abcdefgh", k=4)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with exact and edited copies, repeated rows and ids, empty and null texts, and a column name that clashes."""
    rows, dice = [], random.Random(5)
    for k in range(40):
        words = _text(k % 25)
        for _ in range(dice.randrange(6) if k >= 25 else 0):
            words[dice.randrange(len(words))] = f"edit{dice.randrange(999)}"
        rows.append((k, " ".join(words), f"s{k % 4}", "x"))
    rows += [rows[3], (7, "another text", None, None), (None, " ".join(_text(1)), "s1", "x")]
    rows += [(50, None, None, "x"), (51, "", "s0", "x"), (52, " \n", "s0", "x"), (53, "one two", "s0", "x"), (54, "ONE  two", "s0", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_components_match_all_pairs(docs):
    rows = docs.collect()
    sets = []
    for row in rows:
        words = (row.text or "").lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min((r.doc_id for r, h in zip(rows, group, strict=True) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), least[g]) for r, s, g in zip(rows, sets, group, strict=True))
    got = near_duplicate_components(docs, width=3, percent=85).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == want


def test_links_between_edited_copies_are_found(spark):
    """Each pair of copies is too far from the original and from other pairs, and most of its table cells hold them all."""
    dice, original = random.Random(11), [f"w{k}" for k in range(200)]
    rows = [(0, " ".join(original))]
    for pair in range(60):
        places = dice.sample(range(200), 8)
        for one in range(2):
            words = list(original)
            for place in places[:4]:
                words[place] = f"both{pair}at{place}"
            for place in places[4 + 2 * one : 6 + 2 * one]:
                words[place] = f"one{pair}at{place}"
            rows.append((1 + 2 * pair + one, " ".join(words)))
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=95).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - (k > 0 and k % 2 == 0) for k in range(121)}


def test_one_text_of_each_group_stays(docs):
    left = without_near_duplicates(docs, width=3, percent=85)
    assert left.columns == docs.columns
    group = {(r.row, r.doc_id): r.component for r in near_duplicate_components(docs, width=3, percent=85).collect()}
    kept = [(r.row, r.doc_id) for r in left.select(row_key(F.col("doc_id").cast("long"), "text").alias("row"), "doc_id").collect()]
    assert Counter(group[k] for k in kept if group[k]) == dict.fromkeys(filter(None, group.values()), 1)
    # Two texts have the id 7, but they are not alike.
    assert {r.text == "another text" for r in left.where("doc_id = 7").collect()} == {True, False}
    assert left.where("text is null or trim(replace(text, '\n', '')) = ''").count() == 3
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_one_of_many_repeated_rows_stays(spark):
    """Equal rows, also without ids, leave one row; rows without words all stay."""
    rows = [(1, "a b c d e f")] * 300 + [(None, "g h i j k l")] * 200 + [(None, None)] * 50 + [(2, "")] * 40 + [(3, "m n o p q r"), (3, "m n o p q  r")]
    left = without_near_duplicates(spark.createDataFrame(rows, "doc_id int, text string").repartition(7)).collect()
    counts = Counter((r.doc_id, (r.text or "").replace("  ", " ")) for r in left)
    assert counts == {(1, "a b c d e f"): 1, (None, "g h i j k l"): 1, (None, ""): 50, (2, ""): 40, (3, "m n o p q r"): 1}


def test_shards_hold_equal_counts_without_gaps(docs):
    got = assign_shards(docs, ["doc_id", "text"], shards=5)
    assert got.columns == ["doc_id", "text", "source", "shard", "slot"]
    slots: dict[int, list[int]] = {}
    for row in got.collect():
        slots.setdefault(row.shard, []).append(row.slot)
    assert sum(map(len, slots.values())) == docs.count() and len(slots) == 5
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert assign_shards(docs.limit(0), ["doc_id"], shards=5).count() == 0


def test_mix_meets_its_targets(spark):
    sizes = {"a": 300, "b": 900, "c": 50, None: 200}
    rows = [(k, "w " * (1 + k % 9), source) for source, n in sizes.items() for k in range(n)] + [(1, None, "empty")]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), [3, 1, 2], 1.5)
    given = {r.source: r for r in mixed.groupBy("source", "source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()}
    total = sum(r.source_size for r in given.values())
    assert sum(r.target for r in given.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 9 and r.target <= 2 * r.source_size for r in given.values())
    # a, c and the null source weigh 3, 2 and 1 and are full; b takes the rest. The empty source has nothing to give.
    assert given["c"].target == 2 * given["c"].source_size and given["empty"].taken == 0


def test_benchmark_items_are_found_with_edits(spark):
    items = [(k, " ".join(_text(100 + k, 20 + k))) for k in range(30)] + [(98, "too short"), (99, None)]
    rows, dice = [], random.Random(7)
    for k, text in items[:30]:
        words = text.split()
        for _ in range(allowed_edits(len(words)) if k % 2 else 0):
            words[dice.randrange(len(words))] = "changed"
        rows.append((k, " ".join(_text(200 + k, 30) + words + _text(300 + k, 30)).upper(), "s", None))
    clean = [(100 + k, " ".join(_text(400 + k)), "s", None) for k in range(20)] + [(120, "too short", "s", None), (121, None, "s", None), (122, "", "s", None)]
    docs, benchmark = spark.createDataFrame(rows + clean, DOCS), spark.createDataFrame(items, "item_id long, text string")
    found = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in range(30)}
    assert all(r.first_word == 30 and r.edits == 0 for r in found if r.doc_id % 2 == 0)
    assert {r.doc_id for r in without_benchmark_items(docs, benchmark).collect()} == {r[0] for r in clean}


def test_short_items_are_found_word_for_word(spark):
    chinese = "\u6c34\u5728\u4e00\u4e2a\u6807\u51c6\u5927\u6c14\u538b\u4e0b\u6cb8\u817e"
    benchmark = spark.createDataFrame([(1, "Why is  water"), (2, "water"), (3, chinese), (4, "why is water"), (5, "")], "item_id long, text string")
    texts = ["so why\nis WATER wet", "why is waterproof", "xwhy is water", "water", f"\u95ee{chinese}\u3002 x", None, "", chinese[:-1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word, r.n_words, r.edits) for r in benchmark_matches(docs, benchmark).collect()}
    assert found == {(0, 1, 1, 3, 0), (0, 4, 1, 3, 0), (4, 3, 0, 1, 0)}
    assert {r.doc_id for r in without_benchmark_items(docs, benchmark).collect()} == {1, 2, 3, 5, 6, 7}


def test_archive_stores_one_of_rows_with_the_same_id(spark):
    big = "x" * 2000
    pages = [(9, "b", big), (9, "a", big), (9, "a", big), (1, "c", big), (9, "d", "other"), (9, "e", "other")]
    folder = archive_folder(spark.range(1))
    got = read_archive(write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder).collect()
    kinds = Counter((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in got)
    assert kinds == {(9, "response", None, 2000): 1, (9, "revisit", 9, 2000): 2, (1, "revisit", 9, 2000): 1, (9, "response", None, 5): 2}
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archive(write_archive(none, folder), folder).count() == 0


def test_archive_folders_have_a_name_in_arrow():
    names = {"s3a://b/x": "s3://b/x", "file:/tmp/x": "file:///tmp/x", "file:///tmp/x": "file:///tmp/x", "dbfs:/x": "file:///dbfs/x", "hdfs://n/x": "hdfs://n/x"}
    assert {k: as_arrow_uri(k) for k in names} == names


def test_archive_round_trip(spark):
    big = "<p>é</p>" * 300
    pages = [(1, "http://a.example/1", big), (5, "http://a.example/\r\n5", big), (3, None, big), (2, "u", "small"), (4, "u", "small"), (None, "u", None)]
    folder = archive_folder(spark.range(1))
    got = {r.page_id: r for r in read_archive(write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), folder), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 5), 3: ("revisit", 5), 5: ("response", None), 2: ("response", None), 4: ("response", None), None: ("response", None),
    }
    assert got[5].payload.decode() == big and got[1].payload is None and got[1].payload_bytes == len(big.encode())


def test_url_rules_and_templates(spark):
    rules = [UrlRule("allow", "org"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "com", "/de/")]
    urls = {
        "http://EXAMPLE.org/es/1?x": ("example.org", "/es/1", "example.org/es/", "block"), "https://a.example.org/en": ("a.example.org", "/en", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"), "http://b.org?/es/": ("b.org", "", None, "allow"), None: ("", "", None, "allow"),
    }
    labelled = [f"http://h{k % 3}.com/de/{k}" for k in range(60)] + [f"http://h{k % 3}.org/en/{k}" for k in range(60)]
    unknown = {"http://new.net/de/7": "block", "http://new.net/en/7": "allow"}
    pages = spark.createDataFrame([(u, "x") for u in [*urls, *labelled, *unknown]], "url string, host string")
    got = {r.url: r for r in judge_urls(pages, rules).collect()}
    assert {u: (got[u].host, got[u].path, got[u].rule, got[u].verdict) for u in urls} == urls
    assert {u: got[u].verdict for u in unknown} == unknown


def test_deep_paths_are_told_apart(spark):
    """Labels that differ in the fifth segment only, a host without labels, and tables without pages or labels."""
    rules = [UrlRule("block", "a.com", "/x/1/y/2/bad/0"), UrlRule("allow", "a.com", "/x/1/y/2/good/0")]
    urls = [f"http://a.com/x/1/y/2/{kind}/{start}{k}" for kind in ("bad", "good") for start in (0, 1) for k in range(40)]
    pages = spark.createDataFrame([(u,) for u in [*urls, "http://b.com/q/7"]], "url string")
    got = {r.url: r.verdict for r in judge_urls(pages, rules).collect()}
    assert {u: v for u, v in got.items() if "a.com" in u} == {u: "block" if "bad" in u else "allow" for u in urls}
    assert judge_urls(pages.limit(0), rules).count() == 0
    assert {r.verdict for r in judge_urls(pages, []).collect()} <= {"allow", "block"}


def test_few_blocked_pages_do_not_block_their_siblings(spark):
    rules = [UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]
    counts = {"fr": 1000, "de": 15, "en": 1000}
    urls = [(f"http://a.com/{start}/{k}",) for start, n in counts.items() for k in range(n)]
    got = judge_urls(spark.createDataFrame(urls, "url string"), rules).groupBy(F.split("path", "/")[1], "verdict").count().collect()
    assert {tuple(r) for r in got} == {("fr", "allow", 1000), ("de", "block", 15), ("en", "allow", 1000)}


def test_long_texts_of_one_kind_are_told_apart(spark):
    """Long texts over few words share many shingles, but only the edited copy is near enough."""
    texts = [_text(seed, 6000) for seed in (1, 2, 3)]
    copy = [*texts[0][:5900], *_text(9, 100)]
    rows = [(k, " ".join(words)) for k, words in enumerate([*texts, copy])]
    got = near_duplicate_components(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=85).collect()
    sets = [set(text.split()) for _, text in rows]
    linked = lambda a, b: 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])
    assert [linked(0, k) for k in (1, 2, 3)] == [False, False, True]
    assert {r.doc_id: r.component_id for r in got} == {0: 0, 1: 1, 2: 2, 3: 0}


def test_shingles_are_counted_in_all_texts(spark):
    texts = spark.range(60_000).selectExpr("concat('word', id % 6) AS text")
    counts = _shingle_counts(texts, 1)
    assert counts[counts > 0].tolist() == [10_000] * 6
