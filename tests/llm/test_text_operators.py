"""Text operators against plain Python versions, on rows made up for these tests."""

import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pulseframe.llm import language, licenses, near_text, quality, quotes
from pulseframe.llm.components import connected_components
from pulseframe.llm.main_text import extract_main_text, main_text
from pulseframe.llm.words import find_words

ODD = [None, "", " \t\n", "one", "one two three four five", "a  b \n\n a  b \n", "é ü 漢字  x", "###",
       "x " * 3000, "Line one\nLine one\n \nLine one\r\n", "MIT License mit-license MIT  LICENSE"]


def documents(spark, texts, extra="lang string"):
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, {extra}")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_counts_equal_a_plain_count(spark):
    rng = random.Random(1)
    texts = ODD + [" ".join(rng.choice("ab cd\n e# f g".split(" ")) for _ in range(n)) for n in (5, 40, 300)]
    got = {r.doc_id: r for r in quality.rule_statistics(documents(spark, texts, "n_words string")).collect()}
    for i, text in enumerate(texts):
        w, seen, repeated, covered = words(text), set(), 0, set()
        windows = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        for k in range(len(w) - 4):
            if windows[tuple(w[k:k + 5])] > 1:
                covered |= set(range(k, k + 5))
        for line in (text or "").split("\n"):
            if words(line):
                repeated += line in seen
                seen.add(line)
        assert (got[i].n_words, got[i].word_chars, got[i].n_dup_lines, got[i].n_repeat_words) == (
            len(w), sum(map(len, w)), repeated, len(covered)), text
    assert quality.rule_statistics(documents(spark, [])).count() == 0


def test_forest_sets_unusual_texts_apart(spark):
    rng = random.Random(2)
    plain = [" ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(60)) for _ in range(300)]
    odd = ["### ".join(t.split()) for t in plain[:60]]
    docs = documents(spark, plain + odd)
    labels = docs.select("doc_id", (F.col("doc_id") < 300).cast("int").alias("quality")).where("doc_id % 2 = 0")
    statistics = quality.rule_statistics(docs)
    model = quality.fit_quality_model(statistics, labels)
    kept = {r.doc_id for r in quality.judge(statistics, model).where("kept").collect()}
    assert len(kept & set(range(300))) >= 295 and not kept & set(range(300, 360))
    assert {r.doc_id for r in quality.good_documents(docs, model).collect()} == kept
    assert quality.fit_quality_model(statistics, labels.limit(0)).threshold == float("inf")


def test_license_places_equal_a_plain_scan(spark):
    texts = ODD + ["Released under the MIT License.", "apache License, version 2.0", "mit x license",
                   "GNU General Public License, version 3", "permission is hereby granted, free of charge, to any "
                   "person obtaining one copy of this software and associated documentation files"]
    rows = licenses.scan_licenses(documents(spark, texts, "words string")).collect()
    for row in rows:
        w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
                       re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        want = {(k, t.label) for k in range(len(w)) for t in licenses.PHRASES
                if w[k:k + len(t.notice.split())] == t.notice.split()}
        assert row.n_words == len(w)
        assert {(n.start, n.label) for n in row.notices if n.number < len(licenses.PHRASES)} == want
    labels = {r.doc_id: {n.label for n in r.notices} for r in rows}
    assert labels[len(texts) - 1] == {"mit"} and "gpl-3.0" in labels[len(texts) - 2]


def test_languages_of_mixed_and_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"aa": "tha ing ent ore".split(), "bb": "ciö que llü año".split()}
    text = lambda lang, n: " ".join("".join(rng.choices(parts[lang], k=2)) for _ in range(n))
    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [text("aa", 30), text("bb", 30), text("aa", 30) + " " + text("bb", 20), None, "", "12 ## «»", "x" * 5]
    got = language.label_languages(documents(spark, new, "score string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got[:6]] == ["aa", "bb", "aa", "und", "und", "und"]
    assert [(s.lang, s.first_word, s.n_words) for s in got[2].spans] == [("aa", 0, 30), ("bb", 30, 20)]
    assert all(0 <= r.score <= 1 for r in got)


def test_words_are_scored_in_parts(monkeypatch):
    rng = np.random.default_rng(4)
    text = " ".join(rng.choice(["tha", "ing", "año", "que", "漢字", "12"], 400_000)).encode()
    data = np.frombuffer(text, dtype=np.uint8)
    found = find_words(data, np.array([0, len(data)]))
    uses = rng.random((language.N_SCRIPTS, 3)) < 0.7
    model = language.LanguageModel(["a", "b", "c"], rng.random((language.BUCKETS, 3), dtype=np.float32), uses)
    tracemalloc.start()
    scores, letters = language.word_scores(model, data, found.starts, found.ends)
    assert tracemalloc.get_traced_memory()[1] < scores.nbytes + letters.nbytes + 60 * language.SCORED_BYTES
    tracemalloc.stop()
    few = slice(0, 2000)
    for size in (1, 50, len(data)):
        monkeypatch.setattr(language, "SCORED_BYTES", size)
        again, counts = language.word_scores(model, data, found.starts[few], found.ends[few])
        np.testing.assert_allclose(again, scores[few], atol=1e-6)
        assert (counts == letters[few]).all()
    assert letters[few].tolist() == [sum(c.isalpha() for c in w) for w in text.decode().split(" ")[:2000]]


def test_letters_of_every_script_count(spark):
    texts = ["საქართველოს მთავარი ქალაქი", "አዲስ አበባ ከተማ", "မြန်မာ ဘာသာ", "ភាសា ខ្មែរ", "ދިވެހި ބަސް",
             "ܠܫܢܐ ܣܘܪܝܝܐ", "ⵜⴰⵎⴰⵣⵉⵖⵜ", "𞤀𞤁𞤂𞤃", "plain English words", "Tiếng Việt"]
    rows = [(i, text, f"l{i}") for i, text in enumerate(texts)]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    signs = ["😀 🎉", "— “…” 。", "१२ ৩"]
    got = language.label_languages(documents(spark, texts + signs, "score string"), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == [f"l{i}" for i in range(len(texts))] + ["und"] * 3
    assert [r.score for r in got] == [1.0] * len(texts) + [0.0] * 3


def test_rare_languages_are_learned_beside_common_ones(spark):
    rows = [(i, "common words", "aa") for i in range(2000)] + [(5000 + i, "llü año", "bb") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_language_model(docs, max_texts=20).languages == ["aa", "bb"]


def test_best_labels_equal_a_plain_viterbi():
    rng = np.random.default_rng(4)
    first, penalty = np.array([0, 0, 7, 8, 30]), 1.5
    scores = rng.normal(size=(30, 3))
    got = language.best_labels(scores, first, penalty)
    value = lambda labels, part: sum(part[range(len(labels)), labels]) - penalty * np.count_nonzero(np.diff(labels))
    for a, b in zip(first, first[1:]):
        reached = [(0.0, []) for _ in range(3)]
        for row in scores[a:b]:
            reached = [max((v - penalty * (bool(p) and p[-1] != k) + row[k], p + [k]) for v, p in reached)
                       for k in range(3)]
        if b > a:
            assert value(got[a:b], scores[a:b]) == pytest.approx(max(v for v, _ in reached))


def test_main_text_leaves_other_parts_out(spark):
    body = "A sentence that is long enough, with commas, to count as a paragraph of the article."
    html = (f"<html><head><title>T</title></head><body><header>Site</header><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>We use cookies, and many more words, to fill this notice.</div>"
            f"<div class=layout-with-sidebar><div id=story><h1>Title</h1><p>{body} &amp; more<p>{body}"
            f"<script>var x='<p>no</p>'</script></div><div class=sidebar><p>{body}</p></div></div>"
            f"<section id=comments><p>{body} {body}</p></section><footer>End</footer></body></html>")
    assert main_text(html) == f"Title {body} & more {body}"
    pages = spark.createDataFrame([(1, html, "old"), (2, None, None), (3, "", None), (4, "<p>Short.", None)],
                                  "page_id long, html string, text string")
    assert [r.text for r in extract_main_text(pages).orderBy("page_id").collect()] == [
        main_text(html), "", "", "Short."]


@pytest.mark.parametrize("name", ["elementor-widget-container", "site header-fixed", "layout-sidebar-right"])
def test_main_text_keeps_an_article_whose_wrapper_is_named_like_another_part(name):
    body = "A sentence that is long enough, with commas, to count as a paragraph of the article."
    rest = f"<div class=sidebar><p>{body}</p></div><div id=comments>{f'<p>{body}</p>' * 9}</div>"
    assert main_text(f"<div class='{name}'><p>{body}</p><p>{body}</p></div>{rest}") == f"{body} {body}"
    assert main_text(f"<div class='{name}'><article><p>{body}</p></article>{rest}</div>") == body
    assert main_text("<article>" + f"<div class='{name}'><p>{body}</p></div>" * 3 + "</article>") == " ".join([body] * 3)
    assert main_text(f"<article><p>Short.</p><div class=ad><p>{body}</p></div></article>") == "Short."


def test_signatures_estimate_probability_jaccard():
    value = np.arange(1, 400, dtype=np.uint64) * np.uint64(7919)
    a, b = (value[:300], np.arange(300) % 3 + 1), (value[50:350], np.arange(300) % 4 + 1)
    exact = near_text.probability_jaccard(a, b)
    x, y = (dict(zip(*s)) for s in (a, b))
    plain = sum(1 / sum(max(x.get(j, 0) / x[i], y.get(j, 0) / y[i]) for j in x.keys() | y.keys())
                for i in x.keys() & y.keys())
    assert exact == pytest.approx(plain)
    text = np.repeat([0, 1], 300)
    signed = near_text.signatures(text, np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1])), 2, 4000)
    assert (signed[0] == signed[1]).mean() == pytest.approx(exact, abs=0.04)


def test_near_copies_share_a_class(spark):
    rng = random.Random(5)
    fresh = lambda: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(200)]
    original, texts = fresh(), []
    for _ in range(12):  # each copy differs from the original in one word
        copy = list(original)
        copy[rng.randrange(200)] = "changed"
        texts.append(" ".join(copy))
    texts = [" ".join(fresh())] + texts + [" ".join(original), " ".join(fresh()), None, "", "one two", "one  two", "one"]
    got = near_text.near_duplicate_classes(documents(spark, texts, "class_id string")).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [0, *[1] * 13, 14, 15, 16, 17, 17, 19]
    assert near_text.near_duplicate_classes(documents(spark, [])).count() == 0


def test_a_near_copy_is_found_in_a_bucket_of_many_texts(spark, monkeypatch):
    rng = random.Random(6)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    boilerplate = fresh(170)
    texts = [boilerplate + fresh(30) for _ in range(60)]  # about 0.73 similar to each other
    texts.append(texts[40][:-12] + fresh(12))
    monkeypatch.setattr(near_text, "band_keys", lambda docs: docs.select(
        "doc_id", F.md5("text").alias("same"), F.array(F.lit(1).cast("long")).alias("bands")))
    got = near_text.near_duplicate_classes(documents(spark, map(" ".join, texts))).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [*range(60), 40]


def test_replies_are_linked_to_what_they_quote(spark):
    turns = [
        (1, 0, "First question.\nSecond line."),
        (1, 1, "Someone wrote:\n> First question. second line.\n\nAn answer."),
        (1, 2, "Someone wrote:\n> > First question.\n> > Second line.\n>\n> An answer.\n\nThanks!"),
        (2, 0, "> An answer.\nI saw this elsewhere."), (2, 1, None), (None, 3, "> Thanks!"), (3, 0, ">\n>> deep"),
    ]
    rows = quotes.linked_conversations(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    got = {(r.conv_id, r.turn): (r.parent_conv, r.parent_turn, r.root_conv, r.root_turn, r.depth, r.text) for r in rows}
    assert got[1, 1] == (1, 0, 1, 0, 1, "An answer.") and got[1, 2] == (1, 1, 1, 0, 2, "Thanks!")
    assert got[2, 0] == (1, 1, 1, 0, 2, "I saw this elsewhere.")
    assert got[2, 1] == (None, None, 2, 1, 0, "") and got[3, 0][:2] == (None, None) and len(got) == len(turns)


def test_a_deeper_quotation_links_a_reply_whose_direct_original_is_missing(spark):
    turns = [(1, 0, "First question."), (1, 1, "Unrelated."),  # made up for this test
             (1, 3, "> > First question.\n>\n> A lost answer.\n\nThanks!")]
    rows = quotes.linked_conversations(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    assert {r.turn: (r.parent_turn, r.root_turn) for r in rows} == {0: (None, 0), 1: (None, 1), 3: (0, 0)}


def test_a_quoted_sentence_links_a_reply_and_depth_costs_nothing(spark):
    turns = [(1, 0, "I came late. The train to the coast stood still for an hour."),  # made up for this test
             (1, 1, "Unrelated."), (1, 2, "> The train to the coast\n> stood still for an hour.\n\nWhy?"),
             (2, 0, ">" * 5000 + " Why?\n> I came late.\nMe too."), (2, 1, "> " * 400 + "Me too.")]
    rows = quotes.linked_conversations(spark.createDataFrame(turns, "conv_id long, turn long, text string")).collect()
    got = {(r.conv_id, r.turn): (r.parent_conv, r.parent_turn) for r in rows}
    assert got == {(1, 0): (None, None), (1, 1): (None, None), (1, 2): (1, 0), (2, 0): (1, 2), (2, 1): (2, 0)}


@pytest.mark.parametrize("seed", range(2))
def test_places_equal_a_walk_through_the_replies(spark, seed):
    dice, answers, parents = random.Random(seed), {}, {}
    for k in range(1, 120):
        parents[k] = dice.choice([0, k - 1, dice.randrange(k), None])
        answers.setdefault(parents[k], []).append(k)
    expected = {}

    def walk(node, root, depth, count):
        for k in answers.get(node, []):
            count += 1
            expected[k] = (root, depth, count)
            count = walk(k, root, depth + 1, count)
        return count

    for root in [0, *answers.get(None, [])]:
        walk(root, root, 1, 0)
    links = spark.createDataFrame([((0, k), (0, p)) for k, p in parents.items() if p is not None],
                                  "node struct<conv_id long, turn long>, parent struct<conv_id long, turn long>")
    rows = quotes.reply_order(links).collect()
    assert {r.node.turn: (r.root.turn, r.depth, r.place) for r in rows} == expected and len(rows) == len(expected)


def test_conversations_of_odd_rows(spark):
    schema = "conv_id long, turn long, text string, parent string, level int"
    assert quotes.linked_conversations(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, 0, "Hello there.", "x", 1), (1, 1, "> Hello there.\nHi.", "x", 1)] * 2 + [  # made up for this test
        (None, None, "Hello there.", None, None), (1, 2, "", None, None)]
    got = quotes.linked_conversations(spark.createDataFrame(rows, schema)).collect()
    assert len(got) == 6 and [r.parent_turn for r in got if r.turn == 1] == [0, 0]
    assert sum(r.parent_conv is None for r in got) == 4


def test_articles_in_forms_and_short_sections_are_kept():
    body = "".join(f"<p>Paragraph {i} of the article, with enough words, commas, and length to count.</p>" for i in range(4))
    form = f"<body><form id=aspnetForm><div class=nav><a href=/>Home</a></div><div>{body}</div><input></form></body>"
    assert main_text(form).startswith("Paragraph 0") and "Home" not in main_text(form)
    signup = f"<body><div>{body}</div><form><p>Get our letter, every week, with all the news in it.</p></form></body>"
    assert "letter" not in main_text(signup)
    sections = f"<body><div><p>A short opening section, of one line.</p></div><div>{body}</div><div><p>A short closing section.</p></div></body>"
    assert main_text(sections).startswith("A short opening") and "Paragraph 3" in main_text(sections)


def test_near_duplicate_classes_equal_all_pairs(spark):
    """A family of edited copies around the threshold, where most pairs are just too different."""
    rng = random.Random(13)
    word = lambda: "".join(rng.choices("abcdefgh", k=5))
    first = [word() for _ in range(100)]
    texts = [" ".join(first)]
    for _ in range(150):
        copy = list(texts[rng.randrange(len(texts))].split()) if rng.random() < 0.3 else list(first)
        for _ in range(rng.randint(1, 5)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = [word()] * rng.randint(0, 2)
        texts.append(" ".join(copy))
    texts += ["the same line again " * 20, "the same line again " * 21, texts[5]]
    sets = [near_text.weighted_shingles(pa.array([t]))[1:] for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if near_text.probability_jaccard(sets[i], sets[j]) >= near_text.THRESHOLD and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    # With one pass most of the work is left to the exact last step.
    for passes in (1, near_text.PASSES):
        found = near_text.near_duplicate_classes(documents(spark, texts), passes=passes)
        assert [r.class_id for r in found.orderBy("doc_id").collect()] == group
    assert 5 < len(set(group)) < 140


def test_links_between_passes_are_one_per_text(spark, monkeypatch):
    rng = random.Random(15)
    fresh = lambda n: ["".join(rng.choices("abcdefgh", k=6)) for _ in range(n)]
    boilerplate, original = fresh(170), fresh(200)
    texts = [boilerplate + fresh(30) for _ in range(60)]  # too different, but for the next one
    texts.append(texts[40][:-12] + fresh(12))
    texts += [original[:k] + fresh(1) + original[k + 1:] for k in range(60)]  # similar to two centres
    monkeypatch.setattr(near_text, "band_keys", lambda docs: docs.select("doc_id", F.md5("text").alias("same"), F.expr(
        "if(doc_id < 61, array(1L), array_except(array(2L, 3L, 4L), array(2L + doc_id % 3)))").alias("bands")))
    given = []

    def components(links, *files):
        given.append(links.count())
        return connected_components(links, *files)

    monkeypatch.setattr(near_text, "connected_components", components)
    got = near_text.near_duplicate_classes(documents(spark, map(" ".join, texts))).orderBy("doc_id").collect()
    assert [r.class_id for r in got] == [*range(60), 40, *[61] * 60]
    assert given[0] > 60 and given[-1] == 59 + 1


def test_bitmaps_differ_by_no_more_than_the_shingles():
    rng = np.random.default_rng(14)
    value = rng.integers(0, 1 << 63, 400).astype(np.uint64)
    for n in (0, 1, 30, 300):
        text = np.repeat([0, 1], [300, 300])
        bits = near_text.bitmaps(text, np.concatenate((value[:300], value[n // 3:300 + n // 3])), 2)
        apart = sum(int(x).bit_count() for x in bits[0] ^ bits[1])
        assert apart <= 2 * (n // 3) and apart >= 0.7 * 2 * (n // 3)
