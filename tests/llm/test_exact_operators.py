"""Operators whose result has one right answer, against brute force over small rows."""

import re
from collections import Counter

import pytest
import xxhash

from plantao.llm import simhash
from plantao.llm.components import connected_components
from plantao.llm.decontaminate import benchmark_hits, drop_contaminated
from plantao.llm.personal_data import find_personal_data, mask_personal_data
from plantao.llm.quality import text_measures
from plantao.llm.repeats import remove_repeats
from tests.llm.samples import PASSAGE, documents, prose

LOWER = {c: c + 32 for c in range(65, 91)}
WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TOKENS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark).cache()


def rows_by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_repeats_are_cut_byte_by_byte(spark, docs):
    got, seen = rows_by_id(remove_repeats(docs)), set()
    for r in sorted(docs.collect(), key=lambda r: r.doc_id):
        data = (r.text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\x01" * 100
            seen.add(data[at:at + 100])
        want = bytes(b for b, g in zip(data, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        row = got[r.doc_id]
        assert (bytes(row.kept), row.n_bytes, row.n_removed, row.n_spans) == (want, len(data), sum(gone), spans)


def test_near_duplicates_link_by_bits(spark, docs):
    got = rows_by_id(simhash.near_duplicates(docs))
    prints = {}
    for r in docs.collect():
        words = WORDS.findall((r.text or "").translate(LOWER))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[r.doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert got[r.doc_id].fingerprint % (1 << 64) == prints[r.doc_id]
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component_id for i, r in got.items()} == group
    assert simhash.drop_near_duplicates(docs).columns == docs.columns


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_shards_lose_no_link(spark, monkeypatch, max_bits):
    import numpy as np
    monkeypatch.setattr(simhash, "SHARD_ROWS", 32)
    monkeypatch.setattr(simhash, "CROWDED_ROWS", 60)
    rng = np.random.default_rng(5)
    centre = int(rng.integers(1 << 62))
    values = {int(v) for v in rng.integers(-(1 << 63), (1 << 63) - 1, 150)}
    for _ in range(200):
        near = centre
        for bit in rng.integers(0, 62, rng.integers(1, 5)):
            near ^= 1 << int(bit)
        values.add(near)
    values = sorted(values)
    links = simhash.close_links(spark.createDataFrame([(v,) for v in values], "fingerprint long"), max_bits)
    got = {r.node: r.component for r in connected_components(links).collect()}
    group = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if group[b] < group[a] and ((a ^ b) % (1 << 64)).bit_count() <= max_bits:
                    group[a], changed = group[b], True
    assert {v: got.get(v, v) for v in values} == group


def test_benchmark_windows_are_all_found(spark, docs):
    items = [(1, PASSAGE), (1, PASSAGE), (2, "One"), (3, None), (4, "..."), (None, prose(2, 30)), (5, prose(1, 12))]
    bench = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = TOKENS.findall((text or "").translate(LOWER))
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows.setdefault(tuple(words[i:i + size]), set()).update([] if item is None else [str(item)])
    got = rows_by_id(benchmark_hits(docs, bench))
    clean = set()
    for r in docs.collect():
        words = TOKENS.findall((r.text or "").translate(LOWER))
        hit, found = set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i:i + size])]
        row = got[r.doc_id]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found))
        clean |= set() if hit else {r.doc_id}
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == clean


def test_text_measures(spark, docs):
    got = rows_by_id(text_measures(docs))
    for r in docs.collect():
        text = r.text or ""
        words, lines = WORDS.findall(text), [x for x in text.split("\n") if WORDS.search(x)]
        grams = list(zip(words, words[1:], words[2:]))
        often = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if often[g] > 1 for k in range(3)}
        row = got[r.doc_id]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert row.n_symbols == sum(text.count(c) for c in "#*$%&|<>")


# Made-up addresses and numbers, with the spans that must be found.
PERSONAL = [
    (None, []), ("", []), ("no data here, 12.5 + 3", []),
    ("mail a.b@mail.example.com now", [("email", 5, 25)]),
    ("é a@b.co_c@d.ef", [("email", 2, 8), ("email", 8, 15)]),
    ("1.2.3.4 and 1.2.3.400 and 001.002.003.004.5", [("ip", 0, 7), ("ip", 26, 41)]),
    ("card 4111 1111 1111 1111 ok", [("card", 5, 24)]),
    ("order 4111 1111 1111 1112", []),
    ("call +1 (456) 555-2186 ", [("phone", 5, 22)]),
    ("+12 34", []), ("7" * 5000, []), ("a" * 50000, []), ("x@" * 3000, []),
]


def test_personal_data(spark):
    docs = documents(spark, [t for t, _ in PERSONAL])
    got = rows_by_id(find_personal_data(docs))
    masked = rows_by_id(mask_personal_data(docs))
    for r, (text, want) in zip(sorted(docs.collect(), key=lambda r: r.hash), PERSONAL):
        assert [(s.kind, s.start, s.end) for s in got[r.doc_id].spans if s.checked] == want
        if not want:
            assert masked[r.doc_id].text == text
        for kind, start, end in want:
            assert text[start:end] not in masked[r.doc_id].text and f"[{kind.upper()}]" in masked[r.doc_id].text
        assert masked[r.doc_id].n_chars == (None if text is None else len(masked[r.doc_id].text))
