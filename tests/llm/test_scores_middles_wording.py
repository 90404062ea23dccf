"""Learned scores, middles to fill and the wording of sources, on rows made up for these tests."""

import os
import random

import duckdb
import numpy as np
import pyarrow as pa

import pulseframe.llm
from pulseframe.llm import divergence, fill_middle, pieces, queries, scorer

ODD = [None, "", " \n", "a", "é", "漢字 😀 é x", "<P> marked", "ends in <S", "> begins so", "Ab-ab AB ab", "😀" * 3000,
       "aé" * 40000, "x" * 70000 + "漢" * 70000]
FOLDER = os.path.dirname(pulseframe.llm.__file__)


def store(spark, path, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(str(path / f"{name}.parquet"))


def sql_rows(path, name, tables):
    con = duckdb.connect()
    for table in tables:
        con.execute(f"create view {table} as select * from read_parquet('{path}/{table}.parquet/*.parquet')")
    with open(os.path.join(FOLDER, f"{name}.sql")) as file:
        found = con.execute(file.read())
    return [d[0] for d in found.description], found.fetchall()


def assert_equals_sql(spark, query, path, name):
    columns, want = sql_rows(path, name, ["documents"])
    got = [tuple(r) for r in query(spark, str(path)).select(*columns).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_pieces_hold_every_byte_once_and_no_cut_word():
    texts = [None, "", "ab cd " * 50, "x" * 90 + " y", "short", "é " * 40]
    for limit in (1, 7, 64, 10_000):
        found = [b""] * len(texts)
        for row, data, offsets in pieces.pieces(pa.array(texts), limit):
            for i in range(len(offsets) - 1):
                part = data[offsets[i]:offsets[i + 1]].tobytes()
                assert not found[row + i] or found[row + i].endswith(b" ")
                found[row + i] += part
        assert found == [(t or "").encode() for t in texts]


def test_boundary_index_equals_a_plain_scan():
    rng = random.Random(1)
    mixed = "".join(rng.choice("aé漢😀") * rng.choice((1, 1, 500)) for _ in range(4000))
    for text in ("", "a", "é" * 70000, "a" * 40000 + "😀" * 40000, mixed):
        data = np.frombuffer(text.encode(), dtype=np.uint8)
        want = np.cumsum([0, *[len(c.encode()) for c in text]])
        assert (fill_middle.BoundaryIndex(data)(np.arange(len(text) + 1)) == want).all()


def test_middles_equal_sql_and_are_restored(spark, tmp_path):
    rows = [(i, t, i) for i, t in enumerate(ODD * 8)] + [(3, "repeated id", 1), (3, "repeated id", 1)]
    store(spark, tmp_path, "documents", rows, "doc_id long, text string, n int")
    assert_equals_sql(spark, queries.middles_to_fill, tmp_path, "middles_to_fill")
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    found = fill_middle.fill_in_middle(docs)
    restored = found.select("doc_id", fill_middle.original(found["output"], found["form"]).alias("text")).collect()
    assert sorted((r.doc_id, r.text) for r in restored) == sorted((i, t or "") for i, t, _ in rows)
    assert {r.form for r in found.select("form").distinct().collect()} == {"plain", "psm", "spm"}


def test_wording_equals_sql(spark, tmp_path):
    rng = random.Random(2)
    terms = ["the", "The", "of", "été", "ÉTÉ", "x1y", "rare", "漢字"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(i, " ".join(rng.choices(terms, k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "b", "b", "b", None, "é"]), "x") for i in range(120)]
    rows += [(200 + i, t, "en", "odd", "x") for i, t in enumerate(ODD)]
    rows += [(300, "alone", "zz", "p", "x"), (301, None, "zz", "q", "x"), (302, "one source", "yy", "p", "x")] * 2
    store(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string, source string, term string")
    assert_equals_sql(spark, queries.source_wording, tmp_path, "source_wording")


def test_wording_in_many_blocks_is_the_same(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(" ".join(f"w{chr(97 + rng.randrange(26))}" for _ in range(9)), "en", rng.choice("abc")) for _ in range(60)]
    docs = spark.createDataFrame(rows, "text string, lang string, source string")
    whole = {tuple(r) for r in divergence.source_divergence(docs).collect()}
    monkeypatch.setattr(divergence, "BLOCK_CELLS", 12)
    assert {tuple(r) for r in divergence.source_divergence(docs).collect()} == whole


def test_shares_of_counts_beyond_64_bits_are_exact():
    n, total = np.array([0, 1, 10**14, 10**15 - 1, 10**15]), 10**15
    assert divergence.scaled_share(n, total).tolist() == [1 + 10**9 * int(i) // total for i in n]


def test_words_are_letters_digits_or_single_marks():
    texts = ["Ab cd!!", "", "cd!!", "x\nété|", "!"]
    data, offsets = pieces.text_bytes(pa.array(texts))
    word, text = scorer.word_buckets(data, offsets)
    assert text.tolist() == [0, 0, 0, 0, 2, 2, 2, 3, 3, 3, 4]
    assert word[1] == word[4] and word[2] == word[3] == word[5] == word[10] and word[0] != word[1]


def test_scores_tell_held_out_texts_apart(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choices(["tha", "ing", "ent", "ore", "is"], k=2))
    rows, labels = [], []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 60))]
        good = i % 3 != 0
        rows.append((i, " ".join(words) if good else " ".join(w + "##" for w in words), "x"))
        labels.append((i, int(good) if i % 7 else None, 0))
    rows += [(1000 + i, t, "x") for i, t in enumerate(ODD)] + rows[:2]
    store(spark, tmp_path, "documents", rows, "doc_id long, text string, score string")
    store(spark, tmp_path, "labels", labels, "doc_id long, quality int, toxic int")
    found = queries.document_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held) > 100
    assert np.mean([r.predicted == int(r.doc_id % 3 != 0) for r in held]) >= 0.97


def test_scores_do_not_follow_labels_of_held_out_texts(spark, tmp_path):
    rows = [(i, f"{'good' if i % 2 else 'bad'} text {i}") for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = {r.doc_id for r in docs.where(queries.language.is_held_out(docs["doc_id"])).collect()}
    found = []
    for name, flip in (("a", 0), ("b", 1)):
        folder = tmp_path / name
        folder.mkdir()
        store(spark, folder, "documents", rows, "doc_id long, text string")
        store(spark, folder, "labels", [(i, (i + flip * (i in held)) % 2) for i, _ in rows], "doc_id long, quality int")
        found.append(sorted((r.doc_id, r.score) for r in queries.document_scores(spark, str(folder)).collect()))
    assert found[0] == found[1]


def test_without_documents_or_labels(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    none = docs.selectExpr("doc_id", "1 as quality").limit(0)
    assert {r.score for r in scorer.score_texts(docs, scorer.fit_scorer(docs, none)).collect()} == {0.5}
    empty = docs.limit(0)
    assert scorer.score_texts(empty, scorer.fit_scorer(empty, none)).count() == 0
    assert fill_middle.fill_in_middle(empty).count() == 0
    assert divergence.source_divergence(empty.selectExpr("text", "text as lang", "text as source")).count() == 0
