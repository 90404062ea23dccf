"""Packing, mixing, vector linking and archives, on rows made up for these tests."""

import gzip
import os
import random
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseframe.llm import components, mixing, near_vectors, packing, warc
from pulseframe.llm.components import connected_components
from pulseframe.tables import cut_lineage


def best_fit_bins(lengths, size):
    """Best-fit decreasing, one piece at a time."""
    room = []
    for length in sorted(lengths, reverse=True):
        fits = [r for r in room if r >= length]
        if fits:
            room.remove(min(fits))
            room.append(min(fits) - length)
        else:
            room.append(size - length)
    return Counter(room)


@pytest.mark.parametrize("seed", range(5))
def test_planned_bins_equal_one_by_one_best_fit(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([rng.randint(1, 64), 40, 7]) for _ in range(400)]
    filled = Counter()
    counts = Counter(lengths)
    plan = sorted(packing.plan_placement(dict(counts), 64))
    for k, (length, rank, first, offset) in enumerate(plan):
        last = plan[k + 1][1] if k + 1 < len(plan) and plan[k + 1][0] == length else counts[length]
        for s in range(first, first + last - rank):
            assert offset + length <= 64
            filled[s] += length
    assert Counter(64 - n for n in filled.values()) == best_fit_bins(lengths, 64)


def test_token_ids_stay_out_of_python_while_pieces_are_placed(spark, capsys):
    pieces = spark.createDataFrame([(1, 0, 3, [1, 2, 0]), (2, 0, 1, [0])], "doc_id long, piece int, length long, ids array<int>")
    placed = packing.pack(pieces, 4)
    assert sorted((r.doc_id, r.sequence_id, r.offset, r.ids) for r in placed.collect()) == [(1, 0, 0, [1, 2, 0]), (2, 0, 3, [0])]
    placed.explain()
    plan = capsys.readouterr().out
    assert "ArrowEvalPython" in plan and "MapInArrow" not in plan


def test_packed_pieces_give_back_the_token_ids(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "a", "a  <|endoftext|>b <|endoftext|><|endoftext|>", "<|endoftext|>", "Hello  world \n\n x   y", "tail  ", "<|endoftext|> it's 12,5 €  ok", "word " * 300] * 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    packed = packing.pack_documents(docs, sequence_length=64)
    rows = packed.orderBy("doc_id", "piece").collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for i, text in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        ids = [x for r in own for x in r.ids]
        assert ids == plain.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r.length == 64 for r in own[1:])
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 64
    assert packing.sequences(packed).count() == len(at)
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_sources_meet_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.choice(["a", "b", "B", None]), "w " * rng.randint(1, 30), 7) for i in range(2000)]
    docs = spark.createDataFrame(rows + [(None, "c", None, 7)], "doc_id long, source string, text string, rate int")
    got = mixing.copies(mixing.document_sizes(docs)).collect()
    by = {r.source: (r.source_size, r.target) for r in got}
    assert sum(t for _, t in by.values()) == pytest.approx(1.5 * sum(s for s, _ in by.values()))
    assert all(t <= 2 * s + 1e-6 for s, t in by.values())
    for source, (size, target) in by.items():
        taken = sum(r.size * r.copies for r in got if r.source == source)
        assert taken == pytest.approx(target, rel=0.01) or not size
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)
    assert mixing.mix(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(20, 32))
    x = np.repeat(centres, 15, axis=0) + rng.normal(size=(300, 32)) * 0.25
    x[5] = x[4]
    rows = [(i, v.tolist(), i // 150) for i, v in enumerate(x)]
    odd = [(900, None, 1), (901, [0.0] * 32, 1), (902, [float("nan")] * 32, 1), (903, x[0].tolist(), None), (904, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in near_vectors.near_vectors(table).collect()}
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    linked = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] // 150 == np.arange(300) // 150)
    np.fill_diagonal(linked, False)
    least = near_vectors.local_components(300, *np.nonzero(linked))
    assert [got[i].n_links for i in range(300)] == linked.sum(axis=1).tolist()
    assert [got[i].component_id for i in range(300)] == least.tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i, _, _ in odd)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(20)] + [(100, k) for k in range(101, 140)] + [(7, 7)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert got == {k: 0 for k in range(21)} | {k: 100 for k in range(100, 140)}


def test_links_that_are_settled_take_one_round_and_few_files(spark, monkeypatch):
    stored = []

    def cut(df, *files):
        stored.append(cut_lineage(df, *files))
        return stored[-1]

    monkeypatch.setattr(components, "cut_lineage", cut)
    links = spark.createDataFrame([(i, i // 10 * 10) for i in range(100)], "u long, v long")
    got = {r.node: r.component for r in connected_components(links, 2).collect()}
    assert got == {i: i // 10 * 10 for i in range(100)}
    assert len(stored) == 1 and len(stored[0].inputFiles()) <= 2


@pytest.mark.parametrize("seed", range(3))
def test_components_equal_a_plain_search(spark, seed):
    draw = random.Random(seed)
    links = [(draw.randrange(60), draw.randrange(60)) for _ in range(45)] + [(7, 7)]
    expected = {x: x for link in links if link[0] != link[1] for x in link}
    for _ in expected:
        for u, v in links:
            if u != v:
                expected[u] = expected[v] = min(expected[u], expected[v])
    got = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert sorted((r.node, r.component) for r in got) == sorted(expected.items())


def test_archives_come_back_as_written(spark):
    big = "<p>" + "text é " * 300
    pages = [(1, "http://a.example/x y", big), (2, None, big), (3, "u", "small"), (4, "u", "small"), (5, "u", None)]
    folder = os.path.join(tempfile.mkdtemp(prefix="warc-"), "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = warc.read_archives(spark, folder).withColumn("page", warc.page_id_of(F.col("record_id"))).collect()
    got = {r.page: r for r in rows}
    assert len(rows) == 5 and all(r.gap is None for r in rows)
    assert got[1].record_type == "revisit" and got[1].refers_to == "<urn:page:2>"
    assert got[1].payload_digest == got[2].payload_digest and got[1].payload_bytes == len(big.encode())
    assert {k: bytes(got[k].payload).decode() for k in (2, 3, 4, 5)} == {2: big, 3: "small", 4: "small", 5: ""}


def test_reader_salvages_what_follows_damage():
    records = [warc.format_record(k, "u", b"payload %d" % k * 50, None) for k in range(6)]
    members = [gzip.compress(r) for r in records]
    damaged = members[1][:40] + b"\xff" * 8 + members[1][48:]  # deliberately corrupted
    archive = members[0] + damaged + members[2] + b"\0" + records[3] + records[4][:-200] + members[5] + b"rest"
    parts = list(warc.salvage(archive))
    assert [p.headers.get("warc-record-id") for p in parts if p.gap is None] == [
        f"<urn:page:{k}>" for k in (0, 2, 3, 5)]
    gaps = [(p.start, p.end) for p in parts if p.gap is not None]
    start = len(members[0])
    assert gaps[0] == (start, start + len(damaged)) and gaps[-1] == (len(archive) - 4, len(archive))
    assert list(warc.salvage(b"")) == []


def _ids(parts):
    return [int(p.headers["warc-record-id"][10:-1]) for p in parts if p.gap is None]


def test_reader_keeps_sound_records_of_a_damaged_member():
    payloads = [random.Random(k).randbytes(3000) for k in range(5)]
    records = [warc.format_record(k, "u", payload, None) for k, payload in enumerate(payloads)]
    after = gzip.compress(warc.format_record(9, "u", b"after", None))

    # One record deliberately corrupted before packing: the member itself is sound.
    inner = b"".join([*records[:2], records[2][:-100] + b"?" * 50 + records[2][-50:], *records[3:]])
    parts = list(warc.salvage(gzip.compress(inner) + after))
    assert _ids(parts) == [0, 1, 3, 4, 9]
    start = len(records[0] + records[1])
    assert [p.content for p in parts if p.gap] == [(start, start + len(records[2]))]

    # Bytes deliberately corrupted inside the packed member, and a member cut short.
    for level in (0, 6):
        member = gzip.compress(b"".join(records), level)
        middle = len(member) // 2
        damaged = member[:middle] + bytes(b ^ 255 for b in member[middle:middle + 9]) + member[middle + 9:]
        parts = list(warc.salvage(damaged + after))
        assert _ids(parts)[:2] == [0, 1] and _ids(parts)[-1] == 9 and any(p.gap for p in parts)
        assert len(_ids(parts)) == len(set(_ids(parts))) and 2 not in _ids(parts)
        assert all(p.block.endswith(payloads[k]) for k, p in zip(_ids(parts)[:-1], [p for p in parts if not p.gap]))
        assert _ids(warc.salvage(member[:middle] + after))[:2] == [0, 1]
        assert _ids(warc.salvage(member[:middle] + after))[-1] == 9


def test_reader_finds_records_with_long_headers():
    url = "data:text/plain," + "x" * 200_000
    parts = list(warc.salvage(gzip.compress(warc.format_record(1, url, b"payload", None))))
    assert [(p.gap, p.headers.get("warc-target-uri")) for p in parts] == [(None, url)]
