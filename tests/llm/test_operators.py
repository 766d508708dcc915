"""Corpus operators against plain versions, on small rows made up for the tests, odd ones included."""

import hashlib
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from touchline.llm import components, decontaminate, language, licences, mixing, quality, repeats, rules, sharding, simhash, urlfilter
from touchline.llm.texts import slices

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, score double, shard int"
WORDS = "der die und auf mit amber birch cedar delta ember fjord grove haven inlet jetty knoll larch maple north ocean".split()


def prose(rng, n, words=WORDS):
    return " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def frame(spark, rows):
    """Documents with extra columns whose names the operators use for their own results."""
    return spark.createDataFrame([(*r, "x", 0.5, 7) for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    made = [(i, prose(rng, rng.randint(1, 120)), rng.choice(["en", "de", None]), rng.choice(["a", "a", "b", None])) for i in range(60)]
    made += [(100 + i, made[i % 7][1], "en", "a") for i in range(20)]
    made += [(130 + i, made[3][1] + " " + prose(rng, 3), "en", "b") for i in range(10)]
    return made + [(200, None, None, None), (201, "", "en", "a"), (None, made[1][1], "en", "a"), (None, None, "en", "a"), made[0], (202, "la " * 30_000, "en", "b"), (203, " \n\t ", "de", "a")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return frame(spark, [])


@pytest.fixture(scope="module")
def labels(spark, rows):
    return spark.createDataFrame([(r[0], r[0] % 2) for r in rows if r[0] is not None and r[0] % 3] + [(1, None), (None, 1)], "doc_id long, quality int")


def test_repeated_strings_match_brute_force(docs, empty, rows):
    seen, want = set(), {}
    for id_, text in sorted({(r[0] if r[0] is not None else -1, r[1]) for r in rows}, key=lambda r: (r[0], r[1] or "")):
        data, gone = (text or "").encode(), bytearray(len((text or "").encode()))
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = b"\1" * 100
            seen.add(data[k : k + 100])
        left = bytes(c for c, g in zip(data, gone) if not g)
        want[id_, len(data)] = (sum(gone), len([g for g in bytes(gone).split(b"\0") if g]), hashlib.sha256(left).hexdigest())
    found = repeats.remove_repeats(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        assert want[-1 if r.doc_id is None else r.doc_id, r.n_bytes] == (r.n_removed, r.n_spans, r.kept_sha256)
    assert repeats.remove_repeats(empty).count() == 0


@pytest.mark.parametrize("length", [5, 16, 100])
def test_merged_transforms_find_later_strings(monkeypatch, length):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1 << 10)
    rng = random.Random(length)
    base = bytes(rng.choice(b"ab") for _ in range(150))
    runs = [base[(a := rng.randrange(100)) : a + rng.randrange(1, 150)] * rng.choice([1, 1, 2]) for _ in range(40)]
    runs += runs[:3]
    places = {}
    for run, data in enumerate(runs):
        for at in range(len(data) - length + 1):
            places.setdefault(data[at : at + length], []).append((run, at))
    found = repeats.later_starts(runs, np.array([[run, 0, 0] for run in range(len(runs))]), length)
    assert sorted(zip(*found)) == sorted(p for same in places.values() for p in same[1:])


def test_rule_counts_match_plain_counts(docs, empty, labels, rows):
    want = Counter()
    for r in rows:
        text = r[1] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        want[r[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)] += 1
    found = rules.apply_rules(docs, labels).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == want
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.base_failed and r.kept) for r in found)
    assert rules.apply_rules(empty, labels).count() == 0


def test_quality_is_learned_and_held_out(spark):
    # Invented pages: running text is good, rows of symbols are bad.
    rng = random.Random(3)
    made = [(i, "\n".join(prose(rng, 12) if i % 2 else " ".join(w + "###" for w in prose(rng, 12).split()) for _ in range(4))) for i in range(200)]
    docs, labels = spark.createDataFrame(made, "doc_id long, text string"), spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).where("held_out").collect()
    assert len(found) > 20 and all(r.predicted == r.doc_id % 2 for r in found)


def test_quality_of_odd_rows(docs, empty, labels, rows):
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert {r.score for r in found if r.doc_id in (200, 201, 203)} == {0.0}
    assert quality.score_quality(docs, labels.limit(0)).count() == len(rows)
    assert quality.score_quality(empty, labels).count() == 0


def plain_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(pairs, nodes):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in pairs:
        a, b = top(a), top(b)
        root[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_near_duplicates_match_all_pairs(docs, empty, rows):
    prints = {r[1]: plain_fingerprint(r[1]) for r in rows}
    values = set(prints.values())
    root = groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= 3], values)
    least = defaultdict(lambda: None)
    for r in rows:
        if r[0] is not None:
            g = root[prints[r[1]]]
            least[g] = r[0] if least[g] is None else min(least[g], r[0])
    found = simhash.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.fingerprint, r.component_id) for r in found) == Counter((r[0], f"{prints[r[1]]:016x}", least[root[prints[r[1]]]]) for r in rows)
    assert simhash.near_duplicates(empty).count() == 0


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_close_fingerprints_are_linked(spark, bits):
    rng = random.Random(bits)
    values = {rng.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for k in range(1, 5):
            values.add(v ^ sum(1 << b for b in rng.sample(range(64), k)))
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    frame_ = spark.createDataFrame([(signed(v),) for v in values], "fingerprint long")
    links = [(r.a % (1 << 64), r.b % (1 << 64)) for r in simhash.close_links(frame_, bits).collect()]
    assert all((a ^ b).bit_count() <= bits for a, b in links)
    assert groups(links, values) == groups([(a, b) for a in values for b in values if a < b and (a ^ b).bit_count() <= bits], values)


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (5000, 5000)]
    found = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000}


def test_edited_items_are_found(spark, docs, empty):
    # Benchmark questions made up of invented words.
    rng = random.Random(8)
    item_words = [f"w{i}" for i in range(500)]
    items = {i: [rng.choice(item_words) for _ in range(rng.choice([6, 14, 20, 40]))] for i in range(30)}
    made, edits = [], {}
    for n in range(400):
        k = rng.randrange(30)
        words, limit = list(items[k]), len(items[k]) // 5
        edits[n] = k
        for _ in range(rng.randint(0, limit)):
            words[rng.randrange(len(words))] = "changed"
        made.append((n, f"{prose(rng, 60)}, {' '.join(words).upper()}! {prose(rng, 40)}"))
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items.items()] + [(98, None), (99, "")], "item_id int, text string")
    found = defaultdict(set)
    for r in decontaminate.find_items(spark.createDataFrame(made, "doc_id long, text string"), bench, block_bytes=2000).collect():
        found[r.doc_id].add(r.item_id)
    assert sum(k in found[n] for n, k in edits.items()) >= 0.99 * len(made)
    assert decontaminate.find_items(docs, bench).count() == 0
    assert decontaminate.find_items(empty, bench).count() == 0


@pytest.mark.parametrize("size", [16, 20])
@pytest.mark.parametrize("even", [True, False])
def test_short_items_edited_to_the_limit_are_found(size, even):
    rng = random.Random(size)
    word = lambda: f"w{rng.randrange(10**9)}"
    made = [[word() for _ in range(size)] for _ in range(1000)]
    items = decontaminate.Items(list(range(len(made))), [" ".join(m) for m in made], 0.8, 0.99)
    edits, texts = size // 5, []
    for m in made:
        at = [k * (size + 1) // (edits + 1) - 1 for k in range(1, edits + 1)] if even else rng.sample(range(size), edits)
        texts.append(" ".join([word(), *(word() if k in at else w for k, w in enumerate(m)), *(word() for _ in range(9))]))
    found = {(row + t, k) for row, part in slices(pa.array(texts)) for t, k, _ in items.find(part)}
    assert len(found & {(k, k) for k in range(len(made))}) >= 0.99 * len(made)


def test_mix_meets_its_targets(spark, docs, empty):
    cells = spark.createDataFrame([(s, l, 10 * (i + 1) * (j + 2)) for i, s in enumerate("abc") for j, l in enumerate(["x", "y", None])], "source string, lang string, tokens long")
    targets = {
        "source": spark.createDataFrame([("a", 1.0), ("b", 1.0), ("c", 2.0), ("absent", 5.0)], "value string, share double"),
        "lang": spark.createDataFrame([("x", 0.5), ("y", 0.3), (None, 0.2)], "value string, share double"),
    }
    weights = mixing.rake(cells, targets).collect()
    share = lambda trait: {v: round(sum(r.weight for r in weights if r[trait] == v), 3) for v in {r[trait] for r in weights}}
    assert share("source") == {"a": 0.25, "b": 0.25, "c": 0.5} and share("lang") == {"x": 0.5, "y": 0.3, None: 0.2}
    exponents = {"source": 0.5, "lang": 1.0, "topic": 1.0}
    found = mixing.mix_documents(docs, exponents).collect()
    assert found and all(0 < r.probability <= 1 and r.tokens > 0 for r in found)
    assert mixing.mix_documents(empty, exponents).count() == 0


def test_a_tiny_source_is_taken_whole_and_shrinks_nothing(spark):
    rng = random.Random(8)
    made = [(i, prose(rng, 40), "en" if i % 3 else "de", "a" if i % 4 else "b") for i in range(800)]
    exponents = {"source": 0.7, "lang": 0.9, "topic": 1.0}
    for extra in ([(900, "amber birch", "en", "tiny")], [(900, "amber birch", "en", None)]):
        found = mixing.mix_documents(frame(spark, made + extra), exponents).collect()
        assert 0.8 < sum(r.tokens for r in found) / (800 * 40) < 0.9
        assert [r.probability for r in found if r.doc_id == 900] == [1.0]
    cells = spark.createDataFrame([("a", "x", 900), ("b", "x", 90), ("b", "y", 10)], "source string, lang string, tokens long")
    targets = {"source": mixing.tempered_targets(cells, "source", 0.0), "lang": mixing.tempered_targets(cells, "lang", 1.0)}
    fitted = mixing.rake(cells, targets, 0.5)
    assert {(r.source, r.lang): round(r.part, 3) for r in fitted.collect()}["b", "x"] == 1.0
    assert ("source", "b") in {(r.trait, r.value) for r in mixing.shortfalls(fitted, targets).collect()}


def test_shards_are_even_and_keep_equal_texts_together(docs, empty, rows):
    found = sharding.assign_shards(docs, 5).collect()
    assert len(found) == len(rows)
    slots, places = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.shard].append(r.slot)
        places[r.text_crc32, r.size].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())
    assert sharding.assign_shards(empty, 5).count() == 0


def test_best_fit_takes_the_tightest_bin():
    assert sharding.best_fit([(7, 1), (5, 1), (3, 1), (2, 2)], 10, 3) == [(7, 1, 0), (5, 1, 1), (3, 1, 0), (2, 2, 1)]
    assert sharding.best_fit([(7, 3)], 10, 2) is None


def test_urls_are_judged_by_the_longest_rule(spark):
    urls = ["https://A.Example.net/en/1?x", "http://a.example.net", "http://bad.test/x", "http://sub.bad.test#y", "http://notbad.test/", None, "no scheme", "x://shop.net/", "", "http://a.example.net/en/1"]
    pages = spark.createDataFrame([(i, u, "extra") for i, u in enumerate(urls)], "page_id int, url string, host string")
    sites = spark.createDataFrame([("bad.test",), (None,)], "site string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urlfilter.judge_urls(pages, {"net/": "block", "example.net/en/": "allow"}, sites).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert found[1] == ("a.example.net", "", None, "allow") and found[7][2:] == ("net/", "block")
    assert [found[i][3] for i in (2, 3, 4)] == ["block", "block", "allow"]
    assert found[5] == found[6] == found[8] == ("", "", None, "allow")
    assert urlfilter.judge_urls(pages.limit(0), {"net/": "block"}, sites).count() == 0


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(20_000).selectExpr("concat('k', id) key", "id % 37 = 0 listed")
    levels = urlfilter.build_cascade(keys.where("listed").select("key"), keys.select("key"))
    from pyspark.sql import functions as F

    hit = urlfilter.first_listed(F.array("key"), levels, spark) == 1
    assert len(levels) > 1 and keys.where(hit != F.col("listed")).count() == 0


def test_languages_of_held_out_texts(spark, docs, empty, rows):
    rng = random.Random(2)
    sounds = {"aa": "lo mi ta re su".split(), "bb": "krz szt wny och prz".split()}
    word = lambda l: "".join(rng.choice(sounds[l]) for _ in range(rng.randint(1, 3)))
    made = [(i, " ".join(word(l) for _ in range(20)), l) for i in range(80) for l in [("aa", "bb")[i % 2]]]
    found = language.identify_language(spark.createDataFrame(made, "doc_id long, text string, lang string")).where("held_out").collect()
    assert len(found) > 8 and all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found)
    # A language whose texts are all too long for a sample is learned from a part of them.
    long = [(i, "1. " + " ".join([text] * 60) if l == "bb" else text, l) for i, text, l in made]
    found = language.identify_language(spark.createDataFrame(long, "doc_id long, text string, lang string")).where("held_out").collect()
    assert all(r.lang_pred == ("aa", "bb")[r.doc_id % 2] for r in found)
    odd = {r.doc_id: r for r in language.identify_language(docs).collect()}
    assert {odd[i].lang_pred for i in (200, 201, 203)} == {"und"} and all(0 <= r.score <= 1 for r in odd.values())
    assert language.identify_language(empty).count() == 0


def test_licences_are_stated_or_inherited(spark):
    made = [
        (1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x.txt", "Nothing here."), (3, "a/b/LICENSE", "Licensed under CC BY-NC 4.0."),
        (4, "a/y.txt", "First line.\nLicensed under the Apache License, Version 2.0.\nLast line."), (5, "z/q.txt", None), (6, None, ""), (2, "a/b/c/x.txt", "Nothing here."), (7, "a/k.txt", "A driver needs a licence."),
    ]
    files = spark.createDataFrame([(*r, "x") for r in made], "doc_id int, path string, text string, licence string")
    found = {r.doc_id: (r.licence, r.origin) for r in licences.scan_licences(files).collect()}
    assert found == {
        1: ("MIT", "stated"), 2: ("CC-BY-NC-4.0", "inherited"), 3: ("CC-BY-NC-4.0", "stated"), 4: ("Apache-2.0", "stated"),
        5: (None, None), 6: (None, None), 7: ("MIT", "inherited"),
    }
    assert licences.scan_licences(files.limit(0)).count() == 0


def test_notices_match_a_plain_cosine(spark):
    texts = ["Released under the MIT License.", "released, under the mit license today", "All rights reserved by the author.", "the the the MIT"]
    terms = lambda t: Counter(re.findall(r"[^\W_]+", t.lower()))
    notices = licences.NOTICES
    all_texts = {*texts, *(t for _, t in notices)}
    df = Counter(x for t in all_texts for x in terms(t))
    weigh = lambda t: {x: n * (np.log((1 + len(all_texts)) / (1 + df[x])) + 1) for x, n in terms(t).items()}
    norm = lambda v: np.sqrt(sum(w * w for w in v.values()))
    want = {}
    for text in texts:
        a = weigh(text)
        found = [(round(sum(w * b.get(x, 0) for x, w in a.items()) / norm(a) / norm(b), 9), licence) for licence, b in ((x, weigh(t)) for x, t in notices)]
        cosine, licence = min(found, key=lambda f: (-f[0], f[1]))
        if cosine >= 0.5:
            want[text] = (licence, cosine)
    frame_ = spark.createDataFrame([(t,) for t in texts], "text string")
    matched = licences.match_notices(frame_, notices, 0.5).join(frame_.withColumn("key", licences.key_of("text")), "key")
    assert {r.text: (r.licence, pytest.approx(r.cosine)) for r in matched.collect()} == want


def test_licence_headers_and_full_texts_are_found(spark):
    forms = licences.long_forms()
    # Made-up holders and code around the real licence texts.
    made = [(x, f"Copyright (c) 2020 Ann Example\n\n{t}") for x, t in forms]
    made += [(x, "\n".join(f"# {line}" for line in textwrap.wrap(t, 70)) + "\nimport os\nprint(os.name)\n" * 50) for x, t in licences.HEADERS]
    made += [("MIT", "// SPDX-License-Identifier: MIT\nint x;"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */"), ("Zlib", "# SPDX-License-Identifier: Zlib"), ("MIT", "MIT License\n\nsome words")]
    files = spark.createDataFrame([(i, f"d{i}/f", t) for i, (_, t) in enumerate(made)], "doc_id int, path string, text string")
    found = {r.doc_id: r.licence for r in licences.scan_licences(files).collect()}
    assert [found[i] for i in range(len(made))] == [x for x, _ in made]


def test_pipeline_stages_take_odd_rows(spark, docs, rows, tmp_path):
    import corpus_pipeline

    folder = str(tmp_path)
    spark.createDataFrame([(0, "seven invented words that no text holds")], "item_id int, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        # Written, as repeated column names only fail then.
        stage(spark, docs, folder).write.parquet(f"{folder}/out-{k}")
        out = spark.read.parquet(f"{folder}/out-{k}")
        assert sorted(out.columns) == sorted(docs.columns) and out.count() <= len(rows)
        assert stage(spark, docs.limit(0), folder).count() == 0
    copies = corpus_pipeline.keep_one_of_copies(spark, docs, folder)
    assert copies.where("doc_id is not null").count() == copies.where("doc_id is not null").select("doc_id").distinct().count()
