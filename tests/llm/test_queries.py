"""The queries over a folder: their columns against plain Python.  Credentials and personal data are made up."""

import hashlib
import re
from collections import Counter

import pytest
import xxhash

from plantao.llm import queries
from tests.llm.samples import PASSAGE, documents, prose, texts

LOWER = {c: c + 32 for c in range(65, 91)}
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
MADE_UP = ["write to made.up@example.org, +1 555 123-4567 or 10.0.0.1, card 4111 1111 1111 1111; 10.0.0.999",
           'password = "hunter2.x" under the MIT license and cc by nc', f"{PASSAGE} {PASSAGE}"]
ITEMS = [("b", PASSAGE), ("a", "one"), ("c", None), ("d", "words that no document has in this order at all, not even once")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, [*texts(), *MADE_UP]).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    pages = [(1, "http://www.example.com/en/x", f"<nav>menu</nav><article><p>{prose(1, 30)}</p></article>"),
             (2, "http://a.net/es/1?q", None), (3, None, "")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{root}/pages.parquet")
    return root


@pytest.fixture(scope="module")
def texts_by_id(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(value) -> str:
    return hashlib.sha256(value.encode() if isinstance(value, str) else value).hexdigest()


def compare(result, expected, columns):
    got = {r[0]: tuple(r[c] for c in columns) for r in result.collect()}
    assert got == expected


def spans_digest(text, forms) -> tuple:
    found = sorted((m.start(), i, m.end(), kind) for i, (kind, (form, good)) in enumerate(forms.items())
                   for m in re.finditer(form, text) if good(m))
    counts = Counter(kind for *_, kind in found)
    return *(counts[k] for k in forms), sha(",".join(f"{k}:{a}:{b}" for a, _, b, k in found))


def luhn(digits) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def only_digits(m) -> str:
    return re.sub("[^0-9]", "", m[0])


def test_personal_data_and_secrets(spark, folder, texts_by_id):
    personal = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([ -]?[0-9])+", lambda m: 12 <= len(only_digits(m)) <= 19 and luhn(only_digits(m))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(only_digits(m)) <= 15)}
    compare(queries.document_personal_data(spark, folder), {i: spans_digest(t, personal) for i, t in texts_by_id.items()},
            ["n_email", "n_ip", "n_card", "n_phone", "base_sha256"])
    hidden = {
        "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) > 5),
        "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) > 19), "hex": ("[0-9a-f]+", lambda m: len(m[0]) > 23)}
    compare(queries.document_secrets(spark, folder), {i: spans_digest(t, hidden) for i, t in texts_by_id.items()},
            ["n_assign", "n_access", "n_hex", "base_sha256"])


def test_quality_columns(spark, folder, texts_by_id):
    def measures(text):
        words = SPACED.findall(text)
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
                len(repeated), failed)
    compare(queries.document_quality(spark, folder), {i: measures(t) for i, t in texts_by_id.items()},
            ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"])


def test_contamination_columns(spark, folder, texts_by_id):
    items = {i: ALNUM.findall((t or "").translate(LOWER)) for i, t in ITEMS}

    def hits(text):
        words, hit, found = ALNUM.findall(text.translate(LOWER)), set(), set()
        for item, own in items.items():
            size = min(10, len(own))
            held = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1 if held else 0):
                if tuple(words[i:i + size]) in held:
                    hit |= set(range(i, i + size))
                    found.add(item)
        return len(words), len(hit), len(found), sha(",".join(sorted(found))), bool(hit)
    compare(queries.document_contamination(spark, folder), {i: hits(t) for i, t in texts_by_id.items()},
            ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"])


def test_fingerprints_and_repeats(spark, folder, texts_by_id):
    def fingerprint(text):
        words = SPACED.findall(text.translate(LOWER))
        grams = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}",
    compare(queries.document_near_duplicates(spark, folder), {i: fingerprint(t) for i, t in texts_by_id.items()}, ["fingerprint"])
    kept, seen = {}, set()
    for i, text in sorted(texts_by_id.items()):
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = b"\x01" * 100
            seen.add(data[at:at + 100])
        kept[i] = len(data), sum(gone), sha(bytes(b for b, g in zip(data, gone) if not g))
    compare(queries.document_repeats(spark, folder), kept, ["n_bytes", "n_removed", "kept_sha256"])


def test_licences_languages_pages_and_mixture(spark, folder, texts_by_id):
    named = {r.doc_id: r for r in queries.document_licences(spark, folder).collect()}
    doc = next(i for i, t in texts_by_id.items() if t == MADE_UP[1])
    assert (named[doc].n_words, named[doc].n_base, named[doc].first_word, named[doc].last_word, named[doc].base_labels) == (
        11, 2, 3, 8, "cc-by-nc,mit")
    spoken = queries.document_languages(spark, folder).collect()
    assert {r.doc_id for r in spoken} == set(texts_by_id) and {r.lang_pred for r in spoken} == {"und"}   # no text has a label
    assert [tuple(r)[1:5] for r in queries.page_verdicts(spark, folder).orderBy("page_id").collect()] == [
        ("www.example.com", "/en/x", "www.example.com/en/", "allow"), ("a.net", "/es/1", "net/es/", "block"), ("", "", None, "allow")]
    assert [(r.text, r.n_chars) for r in queries.page_texts(spark, folder).orderBy("page_id").collect()] == [
        (prose(1, 30), len(prose(1, 30))), ("", 0), ("", 0)]
    assert {r.doc_id for r in queries.source_mixture(spark, folder).collect()} <= set(texts_by_id)
