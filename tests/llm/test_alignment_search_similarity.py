"""Token alignment, ranked search and the similarity join against plain versions, on small rows made up for the tests."""

import math
import os
import random
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from touchline.llm import alignment, jaccard, search

SCHEMA = "doc_id long, text string, score long, rank int, key long, tiles string, links string, n_a int, tile long"
WORDS = "amber birch Cedar delta ember fjord größe haven inlet jetty knoll larch maple north ocean 日本 x1".split()


def frame(spark, rows):
    """Documents with extra columns whose names the operators use for their own results."""
    return spark.createDataFrame([(*r, 1, 2, 3, "a", "b", 4, 5) for r in rows], SCHEMA)


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def edited(rng, text, n):
    words = text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = rng.choice(WORDS) + str(rng.randrange(99))
    return "  ".join(words)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    made = [(i, prose(rng, rng.randint(1, 80))) for i in range(40)]
    base = prose(rng, 120)
    made += [(100 + i, edited(rng, base, i % 6)) for i in range(40)]
    made += [(150 + i, made[3][1]) for i in range(5)]
    odd = [None, "", " \n\t ", "la " * 20_000, "<|endoftext|> <s> <unk>", "a▁b", "one two", "ONE\ttwo", "ﬁ 👩‍👩‍👧\r\n\n  x", "!?"]
    return made + [(200 + i, t) for i, t in enumerate(odd)] + [(None, base), (None, None), made[0]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return frame(spark, rows).repartition(5).cache()


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model"


def test_irregular_groups_match_shared_ends():
    rng = random.Random(1)
    for _ in range(300):
        n = rng.randrange(1, 200)
        a, b = (sorted({*rng.sample(range(1, n + 1), rng.randrange(1, n + 1)), n}) for _ in range(2))
        if rng.random() < 0.5:
            b = sorted({*a, n} - set(rng.sample(a, len(a) // 10))) or [n]
        b = sorted({*b, n})
        shared, i, j, want = sorted({*a} & {*b}), 0, 0, []
        for end in shared:
            x, y = a.index(end) + 1, b.index(end) + 1
            if (x - i, y - j) != (1, 1):
                want.append((i, x, j, y))
            i, j = x, y
        assert alignment.irregular_groups(a, b) == want


@pytest.mark.parametrize("frequent", [1, 50, 100_000])
def test_aligned_tokens_match_a_plain_version(spark, docs, rows, files, frequent):
    import sentencepiece
    import tokenizers

    one = tokenizers.Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=files[1])
    pair = alignment.Pair(open(files[0]).read(), open(files[1], "rb").read())
    want, all_links = [], Counter()
    for id_, text in rows:
        a, b = one.encode(" " + (text or ""), add_special_tokens=False).ids, other.encode(text or "")
        data = (" " + (text or "")).encode()
        if not text or b"".join(pair.a[k] for k in a) != data or b"".join(pair.b[k] for k in b) != data:
            a = b = []
        ends_a, ends_b = ([*accumulate(len(side[k]) for k in ids)] for side, ids in ((pair.a, a), (pair.b, b)))
        groups, i, j = [], 0, 0
        for end in sorted({*ends_a} & {*ends_b}):
            x, y = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append(",".join(map(str, a[i:x])) + "|" + ",".join(map(str, b[j:y])))
            i, j = x, y
        links, i, j = [], 0, 0
        while i < len(a):
            links.append((a[i], b[j]))
            i, j = i + (ends_a[i] <= ends_b[j]), j + (ends_b[j] <= ends_a[i])
        all_links.update(links)
        want.append((id_, len(a), len(b), len(groups), ";".join(groups), links))
    highest = {}
    for (_, b), n in all_links.items():
        highest[b] = max(n, highest.get(b, 0))
    want = [(*w[:5], len(w[5]), sum(all_links[x] == highest[x[1]] for x in w[5]), sum(all_links[x] for x in w[5])) for w in want]
    got = alignment.weigh_links(alignment.align_texts(docs, *files), frequent).collect()
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_long_white_space_is_tokenized(files):
    pair = alignment.Pair(open(files[0]).read(), open(files[1], "rb").read())
    text = " " * 2_000_000 + "x"
    assert b"".join(pair.a[k] for k in pair.ids(text)) == text.encode()


def ranked(rows, queries, k=10):
    """Every document scored for every query, one by one."""
    find = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+").findall
    split = lambda text: find(bytes(c + 32 if 65 <= c <= 90 else c for c in (text or "").encode()))
    held = [(id_, Counter(split(text))) for id_, text in rows]
    held = [(id_, c) for id_, c in held if c]
    n, total = len(held), sum(c.total() for _, c in held)
    df, out = Counter(t for _, c in held for t in c), []
    for query, text in queries:
        scores = []
        for id_, c in held:
            share = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * share)) for t in {*split(text)} if t in c)
            scores += [(-score, id_ is None, id_ or 0)] if score > 0 else []
        out += [(query, r, None if none else id_, -s) for r, (s, none, id_) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 500, "query_bytes": 100}])
def test_search_matches_scoring_every_document(spark, docs, rows, sizes):
    rng = random.Random(8)
    queries = [(i, prose(rng, rng.randint(1, 12))) for i in range(15)] + [(20, None), (21, " ?"), (22, "absent"), (23, rows[50][1])]
    items = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    assert sorted(map(tuple, search.search(docs, items, **sizes).collect())) == sorted(ranked(rows, queries))


def grouped(rows, percent=85):
    """Every two documents compared, and links followed."""
    sets = []
    for _, text in rows:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x20\x09-\x0D]+", words)
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    root = [*range(len(rows))]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and root[i] != root[j] and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min((rows[k][0] for k in range(len(rows)) if root[k] == r and rows[k][0] is not None), default=None) for r in {*root}}
    return [(rows[k][0], len(sets[k]), least[root[k]]) for k in range(len(rows))]


def test_similar_documents_match_all_pairs(docs, rows):
    assert sorted(map(tuple, jaccard.similar_documents(docs).collect()), key=str) == sorted(grouped(rows), key=str)


def test_similar_sets_share_a_tile():
    rng = np.random.default_rng(4)
    for size in [1, 2, 3, 7, 12, 13, 20, 40, 90, 200, 700] * 8:
        one = np.unique(rng.integers(-(1 << 62), 1 << 62, size))
        # As many of the values are replaced or left out as the similarity allows.
        gone = size * 15 // (185 if size % 2 else 100)
        other = np.unique(np.concatenate([one[rng.permutation(size)[gone:]], rng.integers(-(1 << 62), 1 << 62, gone * (size % 2))]))
        assert 100 * len(np.intersect1d(one, other)) >= 85 * len(np.union1d(one, other))
        names, sets = jaccard.tiles(np.concatenate([one, other]), np.array([0, len(one), len(one) + len(other)]), 85)
        assert {*names[sets == 0]} & {*names[sets == 1]}


def test_empty_tables(spark, docs, files):
    none, items = frame(spark, []), spark.createDataFrame([(1, "amber")], "item_id long, text string")
    assert alignment.weigh_links(alignment.align_texts(none, *files)).count() == 0
    assert search.search(none, items).count() == 0
    assert search.search(docs, items.limit(0)).count() == 0
    assert jaccard.similar_documents(none).count() == 0


@pytest.mark.parametrize("n", [0, 1, 5000])
def test_bitmap_marks_every_key_and_few_others(spark, n):
    rng = np.random.default_rng(5)
    keys, others = rng.integers(-(1 << 63), 1 << 63, (2, n), np.int64)
    known = jaccard.marks(spark.createDataFrame([(int(k),) for k in keys], "key long"))
    assert jaccard.marked(keys, known).all()
    assert jaccard.marked(others, known).sum() <= n * 0.1


def test_sets_that_share_many_tiles_are_paired_about_once(spark):
    rng = np.random.default_rng(5)
    # Made-up sets 0 to 9 in 60 tiles, each in about two thirds of them; set 10 meets only set 0, in the last tile.
    met = [(tile, key) for tile in range(60) for key in range(10) if rng.random() < 0.66] + [(60, 0), (60, 10)]
    rows = spark.createDataFrame([(t, k, k % 5 if k < 10 else 5, 100, 0, 0, 0, 0) for t, k in met], "tile long, key long, root long, n_shingles long, s0 long, s1 long, s2 long, s3 long")
    found = [tuple(r) for r in jaccard.close_pairs(jaccard.with_earlier(rows), 85).collect()]
    assert {*found} == {(a, b) for b in range(10) for a in range(b) if a % 5 != b % 5} | {(0, 10)}
    assert len(found) < 2 * len({*found})
