"""Corpus operators against plain Python versions, on small tables made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from tokenizers import Tokenizer

from chairlift.llm import (exact_dedup, mixing, near_dedup, outliers, packing, quality_classifier,
                           substring_dedup, url_filter, warc)
from chairlift.session import new_work_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, row int"


def corpus():
    """Invented words with copies, near copies, a shared passage, nulls, an empty and a long text, and other white space."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeionrstx") for _ in range(rng.randint(1, 6)))
    texts = [" ".join(word() for _ in range(rng.randint(1, 160))) for _ in range(60)]
    passage = " ".join(word() for _ in range(50))
    texts += [texts[3]] * 4 + [texts[7].upper(), texts[9] + " end", None, "", " \n\t", "é b \x1c c", "a b " * 60]
    texts += [f"{texts[i]} {passage} {texts[i + 1]}" for i in range(10, 16)] + [" ".join(word() for _ in range(30000))]
    return [(i, t, rng.choice(["en", "fr", None]), rng.choice(["x", "x", "x", "y", None]), None, "k", i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).cache()


def split(text):
    return (text or "").encode().split()


def test_exact_copies(docs):
    groups = {}
    for i, t, *_ in corpus():
        groups.setdefault(t or "", []).append(i)
    expected = {(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {tuple(r) for r in exact_dedup.duplicate_groups(docs).collect()} == expected
    left = exact_dedup.drop_copies(docs.union(docs))
    assert left.columns == docs.columns and left.count() == len(groups)
    smallest = exact_dedup.duplicate_groups(docs, keep="smallest").where("kept").select("doc_id").collect()
    assert {r[0] for r in smallest} == {min(g) for g in groups.values()}


def test_repeated_passages(docs):
    texts = {i: split(t) for i, t, *_ in corpus()}
    seen = Counter(tuple(w[k:k + 35]) for w in texts.values() for k in range(len(w) - 34))
    for row in substring_dedup.remove_repeats(docs).collect():
        words = texts[row.doc_id]
        gone = {k + j for k in range(len(words) - 34) if seen[tuple(words[k:k + 35])] > 1 for j in range(35)}
        left = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        assert (row.n_words, row.n_removed, row.text) == (len(words), len(gone), left)


def similar_groups(texts):
    """(identifier, number of shingles, smallest identifier reached, kept), from all pairs of three-word shingle sets."""
    sets = {}
    for i, t in texts:
        words = [w.lower() for w in split(t)]
        sets[i] = {tuple(words[k:k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    top = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and top[a] != top[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                old, new = max(top[a], top[b]), min(top[a], top[b])
                top = {i: new if x == old else x for i, x in top.items()}
    return {(i, len(s), top[i], top[i] == i) for i, s in sets.items()}


def test_near_copies(docs):
    found = near_dedup.near_duplicates(docs, length=3, threshold=85).collect()
    assert {tuple(r) for r in found} == similar_groups([(i, t) for i, t, *_ in corpus()])


def test_pairs_are_confirmed_on_their_full_sets_without_leaving_spark(spark):
    pairs = spark.createDataFrame([(17, list(range(20)), list(range(3, 20))), (16, list(range(20)), list(range(4, 20))), (0, [1], [2])],
                                  "common long, elements_a array<long>, elements_b array<long>")
    found = pairs.where(near_dedup._reaches(85))
    assert [r.common for r in found.collect()] == [17]
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()


def test_sets_are_shuffled_and_not_the_texts(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, "d e f g"), (2, "d e f g"), (2, " "), (3, "h")], "doc_id long, text string")
    found = near_dedup._full_sets(docs, docs.select("doc_id").where("doc_id < 3").distinct().hint("broadcast"), 3)
    assert sorted((r.id, len(r.elements)) for r in found.collect()) == [(1, 1), (2, 2)]
    plan = near_dedup._with_sets(spark.createDataFrame([(1, 2)], "a long, b long"), docs, 3)._jdf.queryExecution().sparkPlan().toString()
    assert "MapInArrow" in plan and "Aggregate" not in plan[plan.rindex("MapInArrow"):]


def test_near_copies_that_differ_from_the_centre_of_their_group(spark):
    rng = random.Random(11)
    texts = []
    for group in range(3):
        base = [f"w{group}x{k}" for k in range(80)]
        for _ in range(120):
            words = list(base)
            for _ in range(rng.randint(1, 4)):  # few distinct edits, so that some texts share theirs
                place = rng.randrange(0, 80, 8)
                words[place:place + 1] = [f"new{rng.randrange(2)}"] * rng.randrange(3)
            texts.append((len(texts), " ".join(words)))
    expected = similar_groups(texts)
    assert 10 < sum(kept for *_, kept in expected) < 300
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), length=3, threshold=85)
    assert {tuple(r) for r in found.collect()} == expected


def test_near_copies_amid_many_texts_that_are_almost_as_similar(spark):
    common = [f"common{i}" for i in range(90)]
    texts = [(i, " ".join(common + [f"pair{i // 2}x{k}" for k in range(3)] + [f"own{i}x{k}" for k in range(7)])) for i in range(600)]
    found = near_dedup.near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), length=1, threshold=85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i in range(600)}  # 93 of 107 words in a pair, else 90 of 110


def test_blocks_of_a_large_band_cover_all_its_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 2000)
    test_near_copies_amid_many_texts_that_are_almost_as_similar(spark)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(2)
    found = []
    for _ in range(200):
        x = rng.integers(0, 2**63, 130, dtype=np.uint64)
        found.append((near_dedup.signature(np.unique(x[:100])) == near_dedup.signature(np.unique(x[30:]))).mean())
    assert abs(np.mean(found) - 70 / 130) < 0.015


@pytest.mark.parametrize("threshold", [70, 80, 85, 95])
def test_pairs_at_the_threshold_share_a_band(threshold):
    rng, missed = np.random.default_rng(6), 0
    for _ in range(10000):
        x, y = rng.integers(0, 2**32, (2, near_dedup.SLOTS), dtype=np.uint32)
        y = np.where(rng.random(near_dedup.SLOTS) < threshold / 100, x, y)
        missed += not np.isin(near_dedup.band_keys(x, 100, threshold), near_dedup.band_keys(y, 100, threshold)).any()
    assert missed <= 5


def test_rule_counts(docs):
    for r in outliers.quality_rules(docs).collect():
        text = corpus()[r.doc_id][1] or ""
        words = split(text)
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        again = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(len(w.decode()) for w in words), len(again))
        assert r.base_failed == (len(words) < 10 or 100 * len(again) > 20 * len(words)) and not (r.base_failed and r.kept)


def test_outliers_are_rejected(spark):
    rows = [(i, " ".join(f"word{(i * k) % 97}x{k}" for k in range(60)), "en", "s") for i in range(60)]
    rows += [(100 + i, " ".join(f"{'$#*' * 4}{i * k}" for k in range(60)), "en", "s") for i in range(5)]
    kept = {r.doc_id for r in outliers.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).where("kept").collect()}
    assert kept == set(range(60))


def test_mixture_meets_targets(docs):
    rows = mixing.mix_by_weight(docs).join(docs.select("doc_id", "source"), "doc_id").toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all() and (rows["taken"] >= 0).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 1
        assert own["source_size"].iloc[0] == own["size"].sum()
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_flow_serves_overlapping_sources():
    # Only the second pattern serves b; a has to give way, and nothing is repeated without need.
    assert mixing.route({"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 10, "b": 10}) == {"a": 10, "ab": 10}
    assert mixing.route({"a": 10, "ab": 10}, {"a": ["a"], "ab": ["a", "b"]}, {"a": 0, "b": 25}) == {"a": 0, "ab": 25}
    assert mixing.share_out({"x": 10, "y": 90}, {"x": 1, "y": 1}) == {"x": 30.0, "y": 70.0}


def test_packing_is_complete_and_tight(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack(docs, f"{folder}/byte_bpe_50k.tiktoken").toPandas()
    for i, t, *_ in corpus():
        ids = np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4")
        own, at = pieces[pieces.doc_id == i].sort_values("start"), 0
        for p in own.itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids)) and p.ids_crc32 == packing.crc32(ids[at:at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padded = 0
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert (own["offset"] == own["length"].cumsum() - own["length"]).all() and own["length"].sum() <= 2048
        n = int(own["length"].sum())
        padded += n if n & (n - 1) == 0 else 2048
    assert padded <= 1.02 * pieces["length"].sum()


def test_archives_round_trip_in_small_ranges(spark):
    noise = np.random.default_rng(1).integers(0, 256, 30000).astype(np.uint8).tobytes()
    pages = [(1, "http://a/", b"same"), (5, "http://b/", b"same"), (2, None, b""), (7, "http://c/", noise + warc.MARK * 50)]
    folder = new_work_dir(spark, "archives-test")
    table = spark.createDataFrame(pages, "id long, uri string, payload binary")
    assert warc.write_archives(table.coalesce(1), folder) == 4
    for size in (100, 1000, 1 << 20):
        rows = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, folder, size).collect()}
        assert len(rows) == 4 and bytes(rows[7].payload) == pages[3][2] and rows[1].refers_to == "urn:page:5"
        assert rows[1].record_type == "revisit" and rows[1].payload_bytes == 4 and rows[1].payload_digest == rows[5].payload_digest


def test_pages_with_large_ids_and_without_text(spark):
    top = 2**53
    rows = [(top + 1, "u", "same"), (top + 3, None, "same"), (top + 5, "v", "other"), (4, "w", None), (5, "w", ""), (6, "w", "é" * 9), (6, "w", "é" * 9)]
    found = warc.archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), new_work_dir(spark, "large-ids")).collect()
    kinds = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in found)
    assert kinds == [(4, 0, "revisit", 5), (5, 0, "response", None), (6, 18, "response", None), (6, 18, "response", None),
                     (top + 1, 4, "revisit", top + 3), (top + 3, 4, "response", None), (top + 5, 5, "response", None)]
    assert all(r.payload_digest == warc.b32encode(hashlib.sha1((t or "").encode()).digest()).decode() for r, t in
               ((next(r for r in found if r.page_id == i), t) for i, _, t in rows))


def test_long_blanks_are_packed(spark):
    folder = os.environ["TOKENIZER_DIR"]
    text = "a" + " " * 1_000_000 + "b"
    ids = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.token_ids(f"{folder}/byte_bpe_50k.tiktoken", text).tolist() == [*ids, 1]


def test_url_verdicts(spark):
    urls = ["http://WWW.Spam.org/a/?utm_x=1&b=2#t", "https://spam.org/a?b=2", "https://spam.org/a?b=3", "http://x.shop.net/es/1", "http://shop.net", "mail", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("http://spam.org:80/a/?b=2",), (None,)], "url string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, {"net/es/": "block", "net/": "allow"}, listed).collect()}
    assert found == {0: ("www.spam.org", "/a/", None, "block"), 1: ("spam.org", "/a", None, "block"), 2: ("spam.org", "/a", None, "allow"),
                     3: ("x.shop.net", "/es/1", "net/es/", "block"), 4: ("shop.net", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("", "", None, "allow")}


def test_classifier_learns_from_few_labels(spark):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["calm", "river", "stone", "meadow", "light"]) + "." * (rng.random() < 0.1) for _ in range(60))
    rows = [(i, good() if i % 3 else good().upper().replace(" ", "!! "), "en", "s") for i in range(400)] + [(400, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 400, 4)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality_classifier.quality_scores(docs, labels).where("kept").collect()}
    assert len(kept ^ {i for i in range(400) if i % 3} - {400}) <= 8
    assert quality_classifier.drop_low_quality(docs, labels.limit(0)).count() == 401


def test_labels_meet_scores_and_not_the_wide_views(spark, docs, monkeypatch):
    plans, cut = [], quality_classifier.cut
    monkeypatch.setattr(quality_classifier, "cut", lambda df: plans.append(df._jdf.queryExecution().sparkPlan().toString()) or cut(df))
    labels = docs.where("doc_id is not null").selectExpr("doc_id", "cast(doc_id % 2 as int) as quality").where("doc_id % 3 > 0")
    model, _ = quality_classifier.train(docs.selectExpr("doc_id", "text", "'a' as source", "'en' as lang"), labels)
    assert model is not None and len(plans) == 1 + quality_classifier.ROUNDS
    assert all("Join" in plan and "Join" not in plan[plan.index("MapInArrow"):] for plan in plans[1:])
