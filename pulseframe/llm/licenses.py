"""Finding licence notices with a positional index of their rarest words.

Each notice is a template: a label, its words, the share of them that must
stand in place, and a key phrase that must stand there whole.  The index holds,
for every template, its words with the highest inverse document frequency in
the corpus, with their position in the template: one more word than may be
missing, so every match contains one.  A text's occurrences of indexed words
give candidate starts by relative position, and each start is then checked word
by word.  Only built-in DataFrame functions are used, and texts are never
shuffled.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Template(NamedTuple):
    label: str
    notice: str
    key: str = ""  # by default the whole notice
    share: float = 1.0


PHRASES = (
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
)

NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of "
             "this software and associated documentation files", "permission is hereby granted", 0.9),
    Template("bsd", "redistribution and use in source and binary forms with or without modification "
             "are permitted", "source and binary forms", 0.9),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose "
             "with or without fee is hereby granted", "distribute this software", 0.9),
    Template("apache-2.0", "apache license version 2 0"),
    Template("gpl-2.0", "gnu general public license version 2"),
    Template("gpl-3.0", "gnu general public license version 3"),
    Template("lgpl", "lesser general public license"),
    Template("agpl", "affero general public license"),
    Template("mpl", "mozilla public license"),
    Template("epl", "eclipse public license"),
    Template("cc0", "creative commons zero"),
    Template("cc0", "cc0 1 0"),
    Template("cc-by", "licensed under cc by 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-nd", "licensed under cc by nd 4 0"),
    Template("cc-by", "creative commons attribution"),
)

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_frequencies(docs: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """In how many texts each word of the vocabulary occurs."""
    words = F.filter(F.split(F.lower("text"), _SEPARATORS), lambda w: w.isin(*sorted(vocabulary)))
    rows = (docs.select(F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("word").count().collect())
    return {r["word"]: r["count"] for r in rows}


def rarest_words(template: Template, frequencies: dict[str, int]) -> dict[str, list[int]]:
    """The words to index for a template, with all their positions in it."""
    words = template.notice.split()
    may_miss = len(words) - math.ceil(template.share * len(words))
    order = sorted(range(len(words)), key=lambda i: (frequencies.get(words[i], 0), -len(words[i]), words[i], i))
    chosen = {words[i] for i in order[:may_miss + 1]}
    return {w: [i for i, x in enumerate(words) if x == w] for w in chosen}


def _entry(number: int, template: Template) -> Column:
    words = template.notice.split()
    key = template.key.split() or words
    at = next(i for i in range(len(words)) if words[i:i + len(key)] == key)
    return F.struct(
        F.lit(number).alias("number"), F.lit(template.label).alias("label"),
        F.array(*map(F.lit, words)).alias("words"), F.array(*map(F.lit, key)).alias("key"),
        F.lit(at).alias("key_at"), F.lit(math.ceil(template.share * len(words))).alias("least"))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES) -> DataFrame:
    """``docs`` with ``n_words`` and ``notices``, the places of all licence notices.

    A notice is a struct of the template's ``number`` and ``label``, its ``start``
    (a word index from 0) and ``matched``, the share of its words found in place.
    Words are runs of letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A null text counts as empty and has an empty list.  Rows are
    handled one by one, so repeated rows give repeated results; columns of
    ``docs`` other than ``text`` are passed through.
    """
    frequencies = word_frequencies(docs, {w for t in templates for w in t.notice.split()})
    index: dict[str, list[Column]] = {}
    for number, template in enumerate(templates):
        for word, positions in rarest_words(template, frequencies).items():
            index.setdefault(word, []).extend(
                F.struct(F.lit(number).alias("number"), F.lit(p).alias("at")) for p in positions)
    postings = F.create_map(*[x for w, p in index.items() for x in (F.lit(w), F.array(*p))])
    entries = F.array(*[_entry(i, t) for i, t in enumerate(templates)])

    text, lowered = F.coalesce("row.text", F.lit("")), F.col("lowered")
    worth_reading = F.lit(False)
    for word in index:
        worth_reading = worth_reading | F.contains(lowered, F.lit(word))
    words = F.regexp_extract_all(F.translate(text, _UPPER, _LOWER), F.lit(f"({_WORD})"))

    def starts(word: Column, at: Column) -> Column:
        return F.transform(F.element_at(postings, word), lambda p: F.struct(
            p["number"].alias("number"), (at - p["at"]).alias("start")))

    def judged(words: Column, place: Column) -> Column:
        entry = F.element_at(entries, place["number"] + 1)
        there = F.slice(words, place["start"] + 1, F.size(entry["words"]))
        matched = F.size(F.filter(F.zip_with(there, entry["words"], lambda a, b: a == b), lambda x: x))
        key = F.slice(words, place["start"] + entry["key_at"] + 1, F.size(entry["key"]))
        return F.struct(
            place["number"].alias("number"), entry["label"].alias("label"),
            place["start"].alias("start"), (matched / F.size(entry["words"])).alias("matched"),
            ((matched >= entry["least"]) & (key == entry["key"])).alias("found"))

    none = F.array().cast("array<struct<number:int,label:string,start:int,matched:double>>")
    # A column of its own, so that it is made once and not for each word looked for.
    found = docs.select(F.struct("*").alias("row"), F.lower("text").alias("lowered"))
    found = found.select(
        "row", F.regexp_count(text, F.lit(_WORD)).cast("long").alias("n_words"),
        F.when(worth_reading, words).alias("words"))
    found = found.withColumn("places", F.array_distinct(F.flatten(F.filter(
        F.transform("words", starts), lambda x: x.isNotNull()))))
    found = found.withColumn("places", F.filter("places", lambda p: p["start"] >= 0))
    found = found.withColumn("places", F.transform("places", lambda p: judged(F.col("words"), p)))
    notices = F.transform(F.filter("places", lambda p: p["found"]), lambda p: F.struct(
        p["number"].alias("number"), p["label"].alias("label"), p["start"].alias("start"),
        p["matched"].alias("matched")))
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_words", "notices")]
    return found.select(*columns, "n_words", F.coalesce(notices, none).alias("notices"))


def labels_of(notices: Column) -> Column:
    """Distinct labels, sorted and joined by commas."""
    return F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
