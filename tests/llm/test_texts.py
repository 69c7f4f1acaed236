"""Text jobs against plain Python versions, on small rows that the tests make up."""

import bisect
import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from actilake.llm import decontamination, language_model, licenses, ordinal, packing, pii, quality, rules, simhash, substrings, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_chars long, spans string, selected string"  # with names that the jobs use themselves


def table(spark, texts):
    rows = [(i, t, len(t or ""), "s", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    made = [" ".join(rng.choice("abc") for _ in range(rng.choice([0, 1, 4, 13, 40]))) for _ in range(60)]
    prose = [" ".join(f"w{rng.randint(0, 400)}" for _ in range(120)) for _ in range(40)]
    near = [t.replace("w1 ", "v1 ", 1) for t in prose[:20]]
    return [None, "", " \n\t", "one", "é 🎉 É", "a " * 20_000, *made, *prose, *near, *prose[:10]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return table(spark, texts).cache()


def test_near_duplicates(docs, texts):
    def fingerprint(text):
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints, group = [fingerprint(t) for t in texts], list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in range(len(texts))}
    assert sorted(r.doc_id for r in simhash.keep_one(docs.union(docs)).collect()) == sorted(set(group))


def test_dense_groups_are_linked_like_all_pairs():
    rng = np.random.default_rng(5)
    prints = np.uint64(0xABCD << 48) ^ np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 32, (300, 3)).astype(np.uint64), axis=1)
    prints = np.unique(prints)
    group = simhash.link_bucket(prints, 0)
    for i, p in enumerate(prints):
        near = np.bitwise_count(prints ^ p) <= 3
        assert set(group[near]) == {group[i]}


def without_repeats(rows, window):
    """What removal leaves of (doc_id, text) rows, found by comparing all windows as tuples."""
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - window + 1):
            w = tuple(words[k:k + window])
            first[w] = min(i, first.get(w, i))
    for i, words in split:
        gone = {k + n for k in range(len(words) - window + 1) if first[tuple(words[k:k + window])] < i for n in range(window)}
        kept = " ".join(w for k, w in enumerate(words) if k not in gone)
        yield i, len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept


@pytest.mark.parametrize("window, bucket_bytes", [(1, 1 << 24), (13, 1 << 24), (13, 1000), (40, 1000)])
def test_repeated_passages(docs, texts, monkeypatch, window, bucket_bytes):
    monkeypatch.setattr(substrings, "BUCKET_BYTES", bucket_bytes)
    got = [tuple(r) for r in substrings.remove_repeats(docs, window).collect()]
    assert sorted(got) == sorted(without_repeats(enumerate(texts), window))


def test_repeated_passages_of_repeated_and_unnamed_rows(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(5, text), (5, text), (7, "x " + text), (None, text), (None, None)]
    got = [tuple(r)[:3] for r in substrings.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()]
    assert Counter(got) == Counter([(5, 30, 0), (5, 30, 0), (7, 31, 30), (None, 30, 0), (None, 0, 0)])


def test_benchmark_items(spark, docs, texts):
    items = [("7", texts[70]), ("8", "a b"), ("9", ""), ("10", None), ("11", " ".join(texts[75].split()[50:62]))]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        words = word.findall((text or "").lower())
        for i in range(max(len(words) - 9, 1) if words else 0):
            windows.setdefault(tuple(words[i:i + 10]), set()).add(name)
    got = {r.doc_id: r for r in decontamination.find_items(docs, bench).withColumn("hit", decontamination.hit_words()).collect()}
    for i, text in enumerate(texts):
        words, hit, names = word.findall((text or "").lower()), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if found := windows.get(tuple(words[k:k + n])):
                    hit |= set(range(k, k + n))
                    names |= found
        assert (got[i].n_words, got[i].hit, got[i].item_ids) == (len(words), len(hit), sorted(names))
    clean = decontamination.remove_items(docs, bench)
    assert clean.columns == docs.columns
    assert clean.where(F.col("text").contains(items[4][1])).isEmpty()


def test_item_wording_is_found_and_cut_in_one_python_step(spark, monkeypatch):
    texts = [None, "Über one two three, four five six seven!", "eight Nine ten é eleven twelve thirteen fourteen", "plain text"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    bench = spark.createDataFrame([("a", "two three four"), ("b", "nine ten é")], "item_id string, text string")
    for block in (decontamination.ITEM_BLOCK_CHARS, 12):  # 12: several passes over the documents
        monkeypatch.setattr(decontamination, "ITEM_BLOCK_CHARS", block)
        clean = decontamination.remove_items(docs, bench, window=3)
        assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "Über one  five six seven!", "eight  eleven twelve thirteen fourteen", "plain text"]
        assert clean._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def test_packing_round_trip(docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    path = packing.vocabulary_path()
    encode = tokenizers.Tokenizer.from_file(path).encode
    parts = packing.pack(docs, path, length=64, keep_ids=True).collect()
    by_doc, by_sequence = {}, {}
    for r in parts:
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, text in enumerate(texts):
        ids, at = encode(text or "", add_special_tokens=False).ids + [2], 0
        for k, (piece, start, part) in enumerate(sorted(by_doc[i])):
            assert (piece, start, part) == (k, at, ids[at:at + len(part)]) and (k == 0 or len(part) == 64)
            at += len(part)
        assert at == len(ids)
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    space = []  # of sequences filled first fit, the longest pieces first
    for n in sorted((r.length for r in parts), reverse=True):
        at = next((i for i, s in enumerate(space) if s >= n), None)
        if at is None:
            space.append(64 - n)
        else:
            space[at] -= n
    assert len(by_sequence) <= len(space)


def test_plans_hold_every_piece():
    rng = random.Random(6)
    for _ in range(100):
        size = rng.choice([1, 5, 64])
        pieces = {rng.randint(1, size): rng.randint(1, 30) for _ in range(rng.randint(0, 20))}
        plan, count = packing.plan(pieces, size), Counter()
        for content, many in plan:
            assert sum(content) <= size
            for n in content:
                count[n] += many
        assert count == Counter(pieces)


def test_plans_need_no_more_sequences_than_best_fit():
    rng = np.random.default_rng(3)
    for _ in range(3):
        sizes = np.minimum(rng.lognormal(5.5, 1.1, 20_000).astype(int) + 1, 1024)
        bins = []
        for n in sorted(sizes.tolist(), reverse=True):
            at = bisect.bisect_left(bins, n)
            bisect.insort(bins, (bins.pop(at) if at < len(bins) else 1024) - n)
        assert sum(many for _, many in packing.plan(dict(Counter(sizes.tolist())), 1024)) <= len(bins)


def test_personal_data(spark):
    # addresses and numbers made up for the test
    parts = ["a@b.c", "x.y@d-e.f.g", "1.2.3.4", "999.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-9999", "+", "@", "..", " ", "é", "🎉", "\n", "_", "12", "\x01"]
    rng = random.Random(8)
    texts = [None, "", "1 " * 30_000, "1." * 30_000, *("".join(rng.choice(parts) for _ in range(12)) for _ in range(800))]
    digits = lambda m: re.sub("[^0-9]", "", m)
    luhn = lambda d: sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0
    kinds = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15)}
    docs = table(spark, texts)
    for r in pii.find_personal_data(docs).collect():
        for kind, (pattern, good) in kinds.items():
            assert [tuple(s) for s in r[kind]] == [m.span() for m in re.finditer(pattern, texts[r.doc_id] or "") if good(m[0])]
    masked = {r.doc_id: r.text for r in pii.mask_personal_data(docs).collect()}
    assert masked[0] is None and not any("a@b.c" in (t or "") for t in masked.values())


def test_masking_of_very_many_and_overlapping_spans(spark):
    # addresses, numbers and keys made up for the test
    rng = random.Random(21)
    parts = [rng.choice(["é🎉", "word", "a@b.cd", "10.0.0.1", "+49 30 1234567", "key: abc12345de", "password=ab12cd34ef@x.yz", "555-123-4567"]) for _ in range(3000)]
    docs = table(spark, [" ".join(parts), " ".join(parts[:300]), "é a@b.cd", "a@b.cd é"])
    found = {r.doc_id: r for r in pii.find_personal_data(docs).collect()}
    for doc in pii.mask_personal_data(docs).collect():
        text, at, want = found[doc.doc_id].text, 0, ""
        assert all(a.end <= b.start or b.end <= a.start for k in pii.KINDS[:4] for a in found[doc.doc_id][k] for b in found[doc.doc_id].secret)
        for start, end, kind in sorted((s.start, s.end, k) for k in pii.KINDS for s in found[doc.doc_id][k]):
            if start >= at:
                want += text[at:start] + f"[{kind}]"
            at = max(at, end)
        assert doc.text == want + text[at:]


def test_personal_data_without_a_fixed_format(spark):
    # numbers and addresses made up for the test
    values = ["555-123-4567", "(555) 123-4567", "123-45-6789", "GB00 TEST 0000 0000 0000 00", "jane at example dot com", "jane [at] mail [dot] example [dot] org"]
    docs = table(spark, [f"Write to {v} today." for v in values] + ["On 2020-01-02 we met at noon."])
    masked = [r.text for r in pii.mask_personal_data(docs).orderBy("doc_id").collect()]
    assert not any(v in t for v, t in zip(values, masked)) and masked[-1] == "On 2020-01-02 we met at noon."


def test_rare_secrets_are_learned(spark):
    # keys made up for the test, among many dates
    rng = random.Random(13)
    key = lambda: "".join(rng.choice("abcdefABCDEF0123456789") for _ in range(32))
    dates = " ".join(f"20{i % 90 + 10}-0{i % 9 + 1}-1{i % 10}" for i in range(600))
    docs = table(spark, [f"{dates} password: {key()} end" for _ in range(40)] + [f"note: {key()} there"])
    assert pii.find_personal_data(docs).where("doc_id = 40").first().secret == [(6, 38)]


def test_text_statistics(docs, texts):
    for r in rules.text_statistics(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        count = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if count[tuple(words[i:i + 5])] > 1 for k in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))


def test_rules_find_the_bad_texts():
    x = np.random.default_rng(9).random((600, len(rules.FEATURES)))
    bad = (x[:, 0] > 0.7) & (x[:, 2] < 0.5)
    learned = rules.learn_rules(x, bad)
    assert (np.logical_or.reduce([r.on(x) for r in learned]) == bad).mean() > 0.97


def test_ordinal_regression_orders_four_grades():
    rng = np.random.default_rng(10)
    level = rng.integers(0, 4, 2000)
    rows, features = np.repeat(np.arange(2000), 2), np.column_stack([level, 10 + rng.integers(0, 5, 2000)]).ravel()
    model = ordinal.fit(rows, features, np.ones(4000), level.astype(float))
    assert (np.diff(model.thresholds) > 0).all() and len(model.thresholds) == 3
    expected = model.tails(np.bincount(rows, model.weights[features])).sum(axis=1)
    assert np.corrcoef(expected, level)[0, 1] > 0.95


def test_classifiers_on_labelled_and_unlabelled_rows(spark):
    rng = random.Random(11)
    prose = lambda: " ".join(f"w{rng.randint(0, 200)}" for _ in range(40))
    texts = [None, ""] + [prose() + (" grumblefool" if i % 4 == 0 else "") + (" ###" * 20 if i % 5 == 0 else "") for i in range(400)]
    docs = table(spark, texts)
    labels = spark.createDataFrame([(i, int(i > 1 and (i - 2) % 5 > 0), int(i > 1 and (i - 2) % 4 == 0)) for i in range(300)] + [(None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    for rate, wrong in ((quality.rate_quality, lambda r: r.selected == ((r.doc_id - 2) % 5 == 0)), (toxicity.rate_toxicity, lambda r: r.selected != ((r.doc_id - 2) % 4 == 0))):
        rated = rate(docs, labels).collect()
        assert len(rated) == len(texts) and sum(wrong(r) for r in rated if r.doc_id >= 300) <= 5
    assert quality.keep_good(docs, labels.limit(0)).count() == len(texts)


@pytest.mark.parametrize("rated", [[], [(i, 1, 0) for i in range(40)]])
def test_nothing_is_toxic_while_only_harmless_texts_are_known(spark, docs, texts, rated):
    labels = spark.createDataFrame(rated, "doc_id long, quality int, toxic int")
    got = toxicity.rate_toxicity(docs, labels)
    assert got.count() == len(texts) and got.where("selected or tail_probability > 0").isEmpty()
    assert quality.keep_good(docs, labels).count() == len(texts)


def test_language_model_prefers_the_order_it_has_seen(spark):
    rng = random.Random(12)
    texts = [" ".join(f"{a}{k}" for k in (rng.randint(0, 5) for _ in range(40)) for a in "xyz") for _ in range(300)]
    vector = language_model.train(table(spark, texts))
    shuffled = [" ".join(rng.sample(t.split(), 120)) for t in texts[:20]]
    got = [r.mean_log_probability for r in language_model.score_documents(table(spark, texts[:20] + shuffled + [None]), vector).orderBy("doc_id").collect()]
    assert np.mean(got[:20]) > np.mean(got[20:40]) + 0.1 and got[40] is None


def test_rare_words_are_less_probable_than_frequent_ones_of_their_token(spark):
    # invented words: "zq..." is the first that the network cannot tell from "tree"
    token = lambda word: language_model.tokens([word.encode()])[0][language_model.REACH]
    rare = next(w for w in (f"zq{i}" for i in range(10**6)) if token(w) == token("tree"))
    texts = ["a tree stands here"] * 99 + [f"a {rare} stands here", "a tree stands here"]
    got = {r.doc_id: r.log_probability for r in language_model.score_documents(table(spark, texts)).collect()}
    assert got[99] == pytest.approx(got[100] - np.log(100))


def test_license_notices(spark):
    texts = [None, "", "Some text.\nReleased under the MIT License!\nMore.", "licensed under the apache license version 2.0", "A license to thrill was released.",
             "x\n\n" + licenses.TEMPLATES["GPL-3.0"][1].replace("; ", ";\n").replace(", ", ",\n") + "\n\ny"]
    got = {r.doc_id: r.licenses for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert got == {0: [], 1: [], 2: ["MIT"], 3: ["Apache-2.0"], 4: [], 5: got[5]} and "GPL-3.0" in got[5]


def test_license_notices_anywhere_match_a_search_of_all_windows(spark):
    words = lambda t: re.findall("[a-z0-9]+", t.lower())
    pairs = lambda w: set(zip(w, w[1:]))
    dice = lambda a, b: 2 * len(a & b) / (len(a) + len(b)) if a and b else 0
    listed = [(name, words(t)) for name, texts in licenses.TEMPLATES.items() for t in texts]
    rng = random.Random(9)
    filler = "the license of this work is here by some author under a version of software with".split()
    texts = ["Copyright (c) 2020 Jane Doe. Released under the MIT License.",
             "Hello there. " + licenses.TEMPLATES["Apache-2.0"][1] + " Thank you, all of you.",
             "/*\n * " + licenses.TEMPLATES["GPL-3.0"][1].replace("; ", ";\n * ").replace(", ", ",\n * ") + "\n *\n * More follows.\n */"]
    for _ in range(60):
        notice = list(rng.choice(listed)[1])
        for _ in range(rng.randint(0, len(notice) // 8)):
            notice[rng.randrange(len(notice))] = "zebra"
        texts.append(" ".join(rng.choices(filler, k=rng.randint(0, 12)) + notice + rng.choices(filler, k=rng.randint(0, 12))))
    got = {r.doc_id: set(r.licenses) for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert "MIT" in got[0] and "Apache-2.0" in got[1] and "GPL-3.0" in got[2]
    for i, text in enumerate(texts):
        w = words(text)
        near = lambda t, last: any(dice(pairs(w[k:k + len(t)]), pairs(t)) >= .8 for k in range(last))
        alone = {name for line in text.split("\n") for name, t in listed if dice(pairs(words(line)), pairs(t)) >= .8}
        assert alone | {name for name, t in listed if near(t, len(w) - len(t) + 1)} <= got[i], text
        assert got[i] <= alone | {name for name, t in listed if near(t, len(w))}, text  # also windows that the text's end cuts off


def test_many_notices_take_time_in_proportion(spark):
    texts = ["This is here. Released under the MIT License. " * n for n in (1, 3000)]
    assert [r.licenses for r in licenses.scan_licenses(table(spark, texts)).collect()] == [["MIT"]] * 2


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    bench = spark.createDataFrame([], "item_id string, text string")
    for result in (simhash.near_duplicates(none), substrings.remove_repeats(none), decontamination.remove_items(none, bench), pii.mask_personal_data(none),
                   packing.pack(none, packing.vocabulary_path()), rules.judge_quality(none, labels), quality.keep_good(none, labels),
                   toxicity.rate_toxicity(none, labels), licenses.scan_licenses(none), language_model.score_documents(none)):
        assert result.count() == 0
    assert decontamination.find_items(docs, bench).where("longest > 0").isEmpty()
