"""The corpus operators against brute force on small tables.

All texts, credentials, votes and pages are made up for the tests.
"""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from pumpline.llm import (
    common,
    decontaminate,
    jaccard_join,
    main_text,
    packing,
    repeated_bytes,
    secret_scan,
    sharding,
    textbytes,
    toxicity,
    vector_search,
)

WORDS = [a + b for a in "ba de ki lo mu ra se ti vo zu".split() for b in "n r s l t m p".split()]
ODD = [(None, "a null id"), (90, None), (91, ""), (92, " \n"), (93, "One"), (94, "one"), (94, "one")]


def prose(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def changed(text, seed, n):
    words, rnd = text.split(), random.Random(seed)
    for _ in range(n):
        words[rnd.randrange(len(words))] = f"new{rnd.randrange(1000)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Originals, exact copies, copies with growing numbers of changes, odd rows and a very long text."""
    rows = [(i, prose(i, 30 + 40 * i)) for i in range(8)]
    rows += [(10 + i, rows[i][1]) for i in range(8)]
    rows += [(20 + 10 * k + i, changed(rows[i][1], i * k, k)) for k in (1, 2, 4, 8) for i in range(8)]
    return [*rows, *ODD, (95, prose(95, 60_000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, keys string, part int")


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.where("doc_id < 0")


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_groups(documents, texts, nothing):
    sets = {i: shingle_set(t) for i, t in texts if i is not None}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard_join.near_duplicate_groups(documents).collect()
    assert {r.doc_id: r.component_id for r in got} == group | {None: None}
    assert len(got) == len(texts) and all(r.n_shingles == len(sets[r.doc_id]) for r in got if r.doc_id is not None)
    assert jaccard_join.near_duplicate_groups(nothing).count() == 0


def test_groups_do_not_depend_on_block_size(documents, monkeypatch):
    whole = {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(documents).collect()}
    monkeypatch.setattr(jaccard_join, "BLOCK", 2)
    assert {r.doc_id: r.component_id for r in jaccard_join.near_duplicate_groups(documents).collect()} == whole


@pytest.mark.parametrize("n", [20, 400, 900, 5000, 40_000])
def test_sketches_keep_every_similar_pair(n):
    random_sets = np.random.RandomState(n)
    for _ in range(50):
        values = np.unique(random_sets.randint(0, 2**63 - 1, n + 2 * (n // 9)).astype(np.uint64))
        # Both sets lack a ninth of the other's shingles: a similarity of just over 0.8.
        one, two = values[n // 9:], values[:len(values) - n // 9]
        size_class = len(one).bit_length() - 1
        bits = [jaccard_join.sketches(x, 80).reshape(2, -1)[size_class % 2] for x in (one, two)]
        differ = np.bitwise_count(bits[0] ^ bits[1]).sum()
        assert differ <= jaccard_join.most_bits(np.array(len(one) + len(two)), size_class, 80)


def test_repeated_bytes(spark, nothing):
    rows = [(1, "a" * 150), (2, "b" + "a" * 120 + "c"), (3, None), (4, ""), (5, "xyz " * 60), (6, "é" * 90),
            (7, "é" * 51 + "x"), (8, "a" * 99), (9, prose(1, 100)), (10, prose(2, 30) + prose(1, 100)[50:400])]
    # One string of 80 bytes in many surroundings, some of them the same.
    rows += [(20 + i, f"{prose(30 + i % 7, 9)} {prose(29, 40)[:80]} {prose(40 + i % 5, 9)}") for i in range(40)]
    seen, want = set(), {}
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone.update(range(at, at + 100))
            seen.add(data[at:at + 100])
        want[i] = bytes(b for at, b in enumerate(data) if at not in gone)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for group_rows in (50_000, 3):
        got = repeated_bytes.remove_repeated_bytes(table, group_rows=group_rows).collect()
        assert {r.doc_id: bytes(r.kept) for r in got} == want
    twice = spark.createDataFrame([(1, prose(3, 90))] * 2, "doc_id long, text string")
    assert all(not r.spans for r in repeated_bytes.remove_repeated_bytes(twice).collect())
    assert repeated_bytes.remove_repeated_bytes(nothing).count() == 0


def test_nearest_neighbours(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 16)).round(1)
    vectors[50:60] = vectors[40]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(300, None), (320, [0.0] * 16), (340, [float("nan")] * 16), (360, [None] * 16), (None, [1.0] * 16), (400, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_search.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=7, block_rows=64).orderBy("rank").collect():
        got[r.query_id].append(r.vec_id)
    scores = [[float((a * b).sum()) for b in vectors] for a in vectors[::20]]
    assert got == {20 * q: sorted((i for i in range(300) if i != 20 * q), key=lambda i, s=s: (-s[i], i))[:7]
                   for q, s in enumerate(scores)}


def test_shards(documents, texts, nothing):
    got = sharding.shuffle_into_shards(documents, 8).collect()
    assert collections.Counter((r.doc_id, r.text) for r in got) == collections.Counter(texts)
    slots = collections.defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shuffle_into_shards(nothing, 8).count() == 0


def test_communication_matrix_has_exact_sums():
    rows = [5, 0, 17, 100, 2 * 10**9]
    matrix = sharding.communication_matrix(rows, 3, seed=4)
    assert matrix.sum(axis=1).tolist() == rows and np.ptp(matrix.sum(axis=0)) <= 1 and matrix.min() >= 0


def test_counts_are_drawn_without_replacement():
    generator, n = np.random.default_rng(5), 20_000
    for good, bad, draws in ((5, 7, 4), (3, 30, 20), (40, 9, 30), (1, 1, 1), (6, 6, 12)):
        counts = collections.Counter(sharding.hypergeometric(generator, good, bad, draws) for _ in range(n))
        chance = {k: math.comb(good, k) * math.comb(bad, draws - k) / math.comb(good + bad, draws)
                  for k in range(max(0, draws - bad), min(good, draws) + 1)}
        assert counts.keys() <= chance.keys()
        assert all(abs(counts[k] - n * p) <= 5 * math.sqrt(n * p) + 3 for k, p in chance.items())
    good, bad, draws = 3 * 10**11, 5 * 10**11, 3 * 10**11  # so many draws that the rows left matter
    found = np.array([sharding.hypergeometric(generator, good, bad, draws) for _ in range(n)], float)
    share = good / (good + bad)
    spread = math.sqrt(draws * share * (1 - share) * bad / (good + bad))
    assert abs(found.mean() - draws * share) < 5 * spread / math.sqrt(n) and found.std() == pytest.approx(spread, rel=0.03)


def test_shuffle_is_uniform(spark):
    rows = spark.range(0, 40_000, 1, 7)
    shard, slot = (np.array(x) for x in zip(*[(r.shard, r.slot) for r in sharding.shuffle_into_shards(
        rows, 4, seed=3).orderBy("id").select("shard", "slot").collect()], strict=True))
    # Every tenth of the table is spread evenly over the tenths of all shards.
    cells = np.bincount(np.arange(40_000) // 4_000 * 40 + shard * 10 + slot // 1_000, minlength=400)
    assert 250 < ((cells - 100) ** 2 / 100).sum() < 460


def test_packing_is_an_exact_round_trip(spark, documents, texts, nothing):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    marked = [(96, "one<|endoftext|>two <|endoftext|>"), (97, "<|endoftext|"), (98, "<|endoftext|><|endoftext|>\n")]
    texts = texts + marked
    documents = documents.select("doc_id", "text").union(spark.createDataFrame(marked, "doc_id long, text string"))
    want = collections.Counter(tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]) for _, t in texts)
    pieces = sorted(packing.pack_documents(documents, path, 256).collect(), key=lambda r: (r.sequence_id, r.offset))
    place, found, open_ids = 0, collections.Counter(), []
    for p in pieces:
        assert (p.sequence_id * 256 + p.offset, p.length, p.start) == (place, len(p.ids), len(open_ids))
        assert p.offset + p.length <= 256 and p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
        place, open_ids = place + p.length, [*open_ids, *p.ids]
        if len(open_ids) == p.doc_tokens:
            found[tuple(open_ids)] += 1
            open_ids = []
    assert found == want
    assert packing.pack_documents(nothing, path).count() == 0


def test_secrets(spark, nothing):
    weak = "login: maria endpoint: db.example.org:5432 aB3dE5fG7hI9jK1lM3nO5"
    rows = [(1, 'x password = "abcdefghijkl" y'), (2, "token: short"), (3, "AKIA" + "Z9" * 8), (4, "é " + "0f" * 8), (5, weak),
            (6, weak.split()[-1]), *ODD]
    got = {r.doc_id: r for r in secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i].spans for i in (1, 2, 3, 4, 6, 90)] == ["assign:2:26", "", "access:0:20", "hex:2:18", "", ""]
    assert got[5].spans == "identifier:0:12,endpoint:13:42,secret:43:64"
    assert got[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[1].clean_text == 'x [secret]" y' and got[2].clean_text == "token: short" and got[90].clean_text is None
    assert secret_scan.scan_secrets(nothing).count() == 0


def test_every_part_in_the_scope_of_a_secret_is_linked():
    # Made-up credentials. The account's value is the secret itself, so only the parts farther away complete it.
    secret = "aB3dE5fG7hI9jK1lM3nO5"
    text = f"login: maria host: db.example.org account: {secret}"
    assert secret_scan.joined(secret_scan.linked_spans(text)) == "identifier:0:12,endpoint:13:33,secret:43:64"
    rnd = random.Random(4)
    pieces = ["login: maria", "user: li", "user: eva", "host: db.example.org", "https://a.example.org/x", secret,
              f"account: {secret}", f"https://b.example.org/?{secret}", "word " * 30]
    for _ in range(300):
        text = " ".join(rnd.choices(pieces, k=12))
        found = [[(m.start(), kind, m.end()) for m in pattern.finditer(text)] for kind, pattern in (
            (3, secret_scan.WEAK_IDENTIFIER), (4, secret_scan.WEAK_SECRET), (5, secret_scan.ENDPOINT))]
        want = set()
        for s in found[1]:
            near = [[p for p in parts if s[0] - 200 <= p[2] <= s[0] or s[2] <= p[0] <= s[2] + 200]
                    for parts in (found[0], found[2])]
            want.update([s, *near[0], *near[1]] if all(near) else [])
        assert secret_scan.linked_spans(text) == sorted(want)


def test_benchmark_items(spark, nothing):
    items = spark.createDataFrame([(1, prose(1, 30)), (2, prose(2, 50)), (3, None), (4, "")], "item_id long, text string")
    rows = [(1, f"{prose(9, 99)} {prose(1, 30).upper()}, {prose(8, 9)}"), (2, f"{changed(prose(2, 50), 5, 1)} {prose(7, 40)}"),
            (3, prose(6, 500)), (5, " ".join(prose(2, 50).split()[:25])), *ODD]
    found = decontaminate.find_benchmark_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {(r.doc_id, r.item_id, r.start_word) for r in found} == {(1, 1, 99), (2, 2, 0)}
    assert decontaminate.find_benchmark_items(nothing, items).count() == 0


def test_best_windows_equal_a_search_of_all_windows(monkeypatch):
    import pyarrow as pa
    monkeypatch.setattr(decontaminate, "PIECE", 64)
    common = prose(70, 12)  # wording that many items share
    items = [(i, f"{prose(i, 12 + i)} {common if i % 3 else ''}") for i in range(30)] + [(30, "two words"), (31, prose(5, 17))]
    index = decontaminate.ItemIndex(items)
    text = " ".join(f"{changed(t, i, i % 3)} {prose(500 + i, i % 7)}" for i, t in items * 2)
    value, _, counts = decontaminate.words(*decontaminate.buffers(pa.array([text])), decontaminate.PUNCTUATION)
    hashes, _ = decontaminate.shingles(value, counts)
    got = {}
    for i, start, _, similarity in index.search(hashes, 0.8):
        got[i] = max(got.get(i, (0, 0)), (similarity, -start))
    want = {}
    for i, size in enumerate(index.sizes.tolist()):
        best = max((index.similarity(collections.Counter(hashes[at:at + size].tolist()), i), -at) for at in range(len(hashes)))
        if best[0] >= 0.8:
            want[i] = best
    assert got == want and set(range(0, 30, 3)) <= got.keys()  # every third item stands there unchanged


def test_example_index_is_exact(monkeypatch):
    monkeypatch.setattr(toxicity, "BLOCK", 8)
    random_terms = np.random.default_rng(2)
    # Three groups with terms of their own, as languages have, and some terms of all.
    own = [np.unique(np.append(random_terms.integers(0, 30, 4) + 30 * (i % 3), random_terms.integers(90, 120, 2)))
           for i in range(500)] + [np.zeros(0, np.int64)]
    terms = toxicity.Terms(np.concatenate(([0], np.cumsum([len(x) for x in own]))), np.concatenate(own),
                           random_terms.integers(1, 4, sum(map(len, own))))
    index = toxicity.ExampleIndex(np.arange(501), np.arange(501) % 2, terms, np.linspace(1, 3, 120))
    dense = np.zeros((501, 120))
    dense[terms.row, terms.term] = index.weights(terms)
    opened = []
    monkeypatch.setattr(index, "_open", lambda *x, f=index._open: (opened.append(x[0].mean()), f(*x)))
    for i, cosine in enumerate(index.cosines(terms.take(np.arange(0, 500, 5)), 10)):
        found, cosine = index.nearest(cosine, 10)
        every = dense @ dense[5 * i]
        assert set(index.ids[found]) == set(np.flatnonzero(every >= np.sort(every)[-10] - 1e-9))
        assert cosine == pytest.approx(every[index.ids[found]])
    assert sum(opened) < 0.8  # the other blocks were skipped


def test_example_index_takes_little_memory():
    made_up = np.random.default_rng(4)
    own = [np.unique(np.concatenate((made_up.integers(0, 400, 100), made_up.integers(400, 8000, 200)))) for _ in range(3000)]
    terms = toxicity.Terms(np.concatenate(([0], np.cumsum([len(x) for x in own]))), np.concatenate(own),
                           np.ones(sum(map(len, own)), np.int64))
    index = toxicity.ExampleIndex(np.arange(3000), np.arange(3000) % 2, terms, np.linspace(1, 3, 8000))
    tracemalloc.start()
    try:
        index.scores(terms.take(np.arange(256)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 25e6, peak


def test_scoring_tasks_share_one_example_index(spark, monkeypatch):
    from pyspark import cloudpickle
    sizes = []

    def sized(frame, function, schema):
        sizes.append(len(cloudpickle.dumps(function)))
        return common.map_batches(frame, function, schema)

    monkeypatch.setattr(toxicity, "map_batches", sized)
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(40)), i % 2) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    assert toxicity.score_toxicity(table.drop("toxic"), table.drop("text")).count() == 300
    assert sizes[-1] < 20_000, sizes


def test_hashing_words_takes_little_memory():
    data = np.frombuffer(prose(60, 1_000_000).encode(), np.uint8)
    tracemalloc.start()
    try:
        counts = textbytes.words(data, np.array([0, len(data)]))[2]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert counts.tolist() == [1_000_000] and peak < 45e6, peak


def test_terms_are_words_and_beginnings_of_longer_words():
    import pyarrow as pa
    texts = ["Word words, WORD! \u00c9t\u00e9s \u00e9t\u00e9s_1", None, "", "wordy", "word words word \u00e9t\u00e9s \u00e9t\u00e9s_1"]
    terms = toxicity.text_terms(pa.array(texts))
    each = [terms.take(np.array([i])) for i in range(5)]
    # word, words, word*, and the two others with one beginning.
    assert [len(t.term) for t in each] == [6, 0, 0, 2, 6] and each[0].count.sum() == 7
    assert each[0].term.tolist() == each[4].term.tolist() and len(set(each[3].term) & set(each[0].term)) == 1


def test_toxic_texts_without_telling_terms_are_found(spark):
    # Made-up texts: each theme has its own words, too few examples for any word to be telling by itself.
    themes = [prose(900 + i, 12).replace(" ", f"{i} ").split() for i in range(40)]
    rows = [(i, " ".join(random.Random(i).sample(themes[i % 40], 9)), int(i % 40 < 8)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score_toxicity(table.drop("toxic"), table.drop("text")).where("held_out").collect()
    assert len(got) > 50 and all(r.predicted == rows[r.doc_id][2] and r.evidence for r in got)


def test_toxicity_on_held_out_labels(spark, data_root, nothing):
    tables = f"{data_root}/sf0.01"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    got = toxicity.run_score_toxicity(spark, tables).where("held_out").collect()
    pairs = collections.Counter((labels[r.doc_id], r.predicted) for r in got if r.doc_id in labels)
    assert pairs[1, 1] >= 0.7 * (pairs[1, 1] + pairs[1, 0]) and pairs[0, 1] <= 0.02 * pairs[0, 0]
    table = spark.read.parquet(f"{tables}/labels.parquet")
    assert toxicity.score_toxicity(nothing, table).count() == 0


def test_main_text(spark):
    def page(i):
        return (f"<html><head><title>T</title></head><body class='has-sidebar'><div><a href='/'>Home</a></div><nav>menu {i}</nav>"
                f"<div><h1>Title {i}</h1><p>One&nbsp;&amp; <b>t</b>wo\n {i}<p>Three {i}<script>if (a<b) x('</p>')</script></div>"
                f"<div class='comments'>Nice {i}</div><div><p>All rights reserved</p></div><footer>f {i}</footer></body></html>")
    rows = [(i, "https://a.example.org/x", page(i), 1) for i in range(9)]
    rows += [(20, None, None, 1), (21, "", "", 1), (22, "u", "<article>a<br>b<li>" + "<div>" * 3000 + "c", 1)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, host int")).collect()}
    assert got == {i: f"Title {i} One & two {i} Three {i}" for i in range(9)} | {20: "", 21: "", 22: "a b c"}


def test_main_text_keeps_articles_in_elements_with_telling_names(spark):
    def pages(host, form):
        return [(f"https://{host}/{i}", form.format(i=i, text=prose(i, 40), more=prose(50 + i, 9))) for i in range(6)]
    menu = "<div><a href='/'>Home</a> <a href='/all'>All</a></div>"
    forms = [menu + "<div class='layout with-sidebar'><div class='sidebar'>see {i}</div><p>{text}</p><p>{more}</p></div>",
             menu + "<article class='post comments-open'><p>{text}</p><p>{more}</p></article><div id='comments'>no {i}</div>",
             menu + "<form><article><div class='social-on'>{text}</div></article></form><div>{more}</div><nav>{i}</nav>"]
    rows = [(n, *page) for n, page in enumerate(p for k, form in enumerate(forms) for p in pages(f"h{k}.example.org", form))]
    got = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {6 * k + i: f"{prose(i, 40)} {prose(50 + i, 9)}" for k in range(3)
                                                for i in range(6)}


def test_templates_of_a_host_with_three_layouts(spark):
    promotion = "<div><p>Read all our stories for one month at half the price</p></div>"
    layouts = ["<div class='news'><p>{text}</p><p>Read on</p></div>", "<section><div class='blog'><p>{text}</p></div></section>",
               "<table><tr><td>{text}</td><td>yes</td></tr></table>"]
    # The promotion is on 24 of 60 articles over all layouts, "Read on" on all of one layout.
    rows = [(i, f"https://www.example.org/{i}", layouts[i % 3].format(text=prose(i, 30)) + promotion * (i % 5 < 2))
            for i in range(60)]
    rows += [(100 + i, f"https://www.example.org/p{i}", f"<main><p>{prose(100 + i, 30)}</p>{'<p>Yes</p>' * (i % 3 == 0)}</main>")
             for i in range(24)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert {i: t for i, t in got.items() if i < 100} == {i: prose(i, 30) for i in range(60)}
    assert all(got[100 + i] == prose(100 + i, 30) + " Yes" * (i % 3 == 0) for i in range(24))


def test_article_text_that_recurs_or_has_telling_names_stays(spark):
    step, promotion = "<li>Preheat the oven to 350 degrees</li>", "<ul><li>Read all our stories at half the price</li></ul>"
    named = ("<p class='ad-hoc'>made {i}</p><div class='share-price'>cost {i}</div>"
             "<pre><span class='hljs-comment'># one {i}</span> <span class='token comment'># two {i}</span></pre>"
             "<div class='comment-list'>nice {i}</div>")
    rows, want = [], {}
    for i in range(200):
        # A quarter of the pages share a step, and a third, beside the article, a promotion.
        tag, shares = ("article", "div")[i % 2], i // 2 % 4 == 0
        rows.append((i, f"https://cook.example.org/{i}", f"<body><{tag}><p>{prose(i, 40)}</p><ol>{step * shares}<li>{prose(i, 9)}"
                     f"</li></ol>{named.format(i=i)}</{tag}>{promotion * (i % 3 == 0)}</body>"))
        want[i] = (f"{prose(i, 40)} {'Preheat the oven to 350 degrees ' * shares}{prose(i, 9)} made {i} cost {i} "
                   f"# one {i} # two {i}")
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()} == want
    # The same where templates are joined to their pages.
    assert {r.page_id: r.text for r in main_text.extract_main_text(pages, most_shared=0).collect()} == want
    assert main_text.extract_main_text(pages.limit(0)).count() == 0
