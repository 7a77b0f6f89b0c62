"""Spelling groups against a comparison of all words."""

import random
import re
from collections import Counter

from plantao.llm.spelling import group_spellings
from tests.llm.samples import documents, texts

LOWER = {c: c + 32 for c in range(65, 91)}


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same + 1:] == b[same + 1:] if len(a) == len(b) else a[same:] == b[same + 1:])


def brute_force(rows: list) -> set:
    counts = Counter(w.translate(LOWER) for text in rows for w in re.findall("[A-Za-zÀ-ÿ]{6,}", text or ""))
    counts = {w: n for w, n in counts.items() if n >= 5}
    near = {w: sorted((v for v in counts if is_near(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: near[w][0] if near[w] and counts[near[w][0]] >= 5 * counts[w] else None for w in counts}

    def root(w):
        return root(form[w]) if form[w] else w
    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def misspellings(seed: int = 3) -> list:
    """Texts of few words, many with an edited letter; also repeated letters, accents, and long words."""
    rng = random.Random(seed)
    base = ["banana", "aaaaaaa", "bookkeeper", "Überfall", "straße", "l" * 64, "m" * 30 + "n" * 36, "abcdefghij" * 30]
    rows = []
    for _ in range(400):
        word = rng.choice(base)
        for _ in range(rng.choice([0, 0, 0, 1, 1, 2])):
            at = rng.choice([0, 1, 2, len(word) // 2, len(word) - 1])
            word = word[:at] + rng.choice(["", "a", "k", "ß", "é"]) + word[at + rng.randint(0, 1):]
        rows.append(f"{word}, {word}-{word}_{word.upper() if word.isascii() else word} {word}")
    return [*rows, *["banana " * 3000, "bananaa " * 300, "bananaak " * 5, "aaaaaaa " * 9000, "l" * 64 + " " + "L" * 65] * 5]


def test_equals_comparison_of_all_words(spark):
    rows = [*misspellings(), *texts()]
    got = group_spellings(documents(spark, rows)).collect()
    want = brute_force(rows)
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert any(form and root != form for _, form, root, *_ in want) and any(len(w) > 66 and n for w, *_, n, _ in want)


def test_no_words(spark):
    schema = "text string, word string, n int, id int"
    assert group_spellings(spark.createDataFrame([], schema)).collect() == []
    assert group_spellings(spark.createDataFrame([(None, "a", 1, 1), ("", None, 1, 1)], schema)).collect() == []
