"""Token ids, whitened embeddings and vector codes against plain versions, on small rows that the tests make up."""

import hashlib
import os
import random

import numpy as np
import pytest

from actilake.llm import codes, encoding, jobs, packing, whitening

VECTORS = "vec_id long, embedding array<float>, label int, n string, error string"  # with names that the jobs use themselves


def made_texts():
    rng = random.Random(3)
    kinds = ["abc", "the quick'snt ", "  \n.,'s re", "中文字，符合。并测试　", "ab 12 --", "a\x1c \t\r\n\u0085b", "é🎉 "]
    made = ["".join(rng.choice(kind) if rng.random() < .97 else rng.choice(["<|endoftext|>", " the ing", "\n\n"]) for _ in range(rng.randint(0, 150)))
            for kind in kinds * 12]
    return [None, "", " ", "a" * 700, "中" * 500, "<|endoftext|>" * 30, "word " * 400, *made, *made[:9]]


@pytest.mark.parametrize("leaf", [7, 40, 1 << 16])
def test_encoding_gives_what_the_vocabulary_defines(spark, leaf):
    reference = pytest.importorskip("tokenizers").Tokenizer.from_file(packing.vocabulary_path())
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, ids string, n string")
    docs = docs.union(docs.where("doc_id in (3, 6)")).repartition(4)
    got = encoding.decode(encoding.encode(docs, packing.vocabulary_path(), leaf), packing.vocabulary_path()).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 3, 6])
    for r in got:
        ids = reference.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert (r.ids, r.text) == (ids, reference.decode(ids, skip_special_tokens=False))


def test_encoding_without_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert encoding.decode(encoding.encode(docs, packing.vocabulary_path()), packing.vocabulary_path()).collect() == []


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(8)
    centres = rng.normal(0, .3, (6, 16))
    rows = [(i, (centres[i % 6] + rng.normal(0, .05, 16)).astype("f4").tolist(), [None, 1, 2, 2][i % 4]) for i in range(900)]
    rows[40:90] = [(i, rows[3][1], 7) for i in range(40, 90)]  # one vector many times, also among the first ids
    rows[5:8] = [(i, rows[3][1], 7) for i in range(5, 8)]
    bad = [None, [None] * 16, [float("nan")] * 16, [float("inf")] + [0.0] * 15, [], [1.0] * 3]
    return rows, [(-i, v, 1) for i, v in enumerate(bad, 1)]


@pytest.fixture(scope="module")
def embeddings(spark, vectors):
    return spark.createDataFrame([(*r, "x", "y") for r in sum(vectors, [])], VECTORS).repartition(3).cache()


def test_whitening(embeddings, vectors):
    x = np.floor(1024 * np.array([r[1] for r in vectors[0]], float)).astype(int) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    value, vector = np.linalg.eigh(centred.T @ centred / n)
    got = whitening.whiten(embeddings).collect()
    assert len(got) == 8 * n
    own = np.zeros((n, 8))
    for r in got:
        own[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, int(r.deviation)) == (n, sum((n * int(a) - int(b)) ** 2 for a, b in zip(x[r.vec_id], total)))
        assert r.explained == pytest.approx(value[-r.component] / value.sum(), rel=1e-9) and r.identity_error < 1e-9
    want = centred @ vector[:, ::-1][:, :8] / np.sqrt(value[::-1][:8])
    assert np.allclose(np.abs((own * want).mean(axis=0)), 1, atol=1e-8)


def test_whitening_of_odd_tables(spark):
    assert whitening.whiten(spark.createDataFrame([(1, None, 1, "", "")], VECTORS)).collect() == []
    same = whitening.whiten(spark.createDataFrame([(i, [1.0, 2.0], 1, "", "") for i in range(3)], VECTORS)).collect()
    assert len(same) == 6 and all(r.whitened is None and r.deviation == 0 for r in same)
    line = whitening.whiten(spark.createDataFrame([(i, [float(i), 2.0], 1, "", "") for i in range(3)], VECTORS)).collect()
    assert sorted(round(abs(r.whitened), 6) for r in line if r.component == 1) == [0, 1.224745, 1.224745]


def plain_codes(vectors, parts=8, entries=16, rounds=6):
    x = np.floor(4096 * np.array(vectors, float)).astype(int).reshape(len(vectors), parts, -1)
    book = x[:entries].copy()
    for last in range(rounds + 1):
        apart = ((x[:, None] - book[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=1)
        if last == rounds:
            return code, np.take_along_axis(apart, code[:, None], axis=1).sum(axis=(1, 2)), book.transpose(1, 0, 2)
        for p in range(parts):
            for e in range(len(book)):
                if (code[:, p] == e).any():
                    book[e, p] = x[code[:, p] == e, p].sum(axis=0) // (code[:, p] == e).sum()


@pytest.mark.parametrize("n", [1, 11, 900])
def test_vector_codes(spark, embeddings, vectors, n):
    kept = vectors[0][:n]
    code, error, book = plain_codes([r[1] for r in kept])
    got, own = codes.compress(embeddings.where(f"vec_id < {n}"))
    assert (own == book).all()
    labels = [r[2] for r in kept]
    want = {i: ("".join(f"{c:02x}" for c in code[i]), error[i], sum(e for e, other in zip(error, labels) if other == labels[i])) for i in range(n)}
    rows = codes.add_label_errors(got).collect()
    assert len(rows) == n and {r.vec_id: (r.code, r.error, r.label_error) for r in rows} == want


def test_vector_codes_without_rows(spark):
    got, _ = codes.compress(spark.createDataFrame([(1, None, 1, "", "")], VECTORS))
    assert codes.add_label_errors(got).collect() == []


def test_jobs_on_tables_with_odd_rows(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts = {r.doc_id: r.text or "" for r in jobs._table(spark, root, "documents").select("doc_id", "text").collect()}
    for r in jobs.encoded_texts(spark, root).collect():
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()
    whitened = jobs.whitened_embeddings(spark, root)
    usable = jobs.vector_codes(spark, root).count()
    assert whitened.count() == 8 * usable and whitened.where("deviation is null").isEmpty()
