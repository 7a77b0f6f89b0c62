"""Small made-up documents for the tests, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, hash long, words int, node string"
PASSAGE = ("a passage of more than ten plain words that several of the documents and one benchmark item share "
           "from its first word to its very last")


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(rng.randint(2, 9))) for _ in range(n))


def texts() -> list:
    """Null, empty and blank texts, copies, near copies, shared passages, and one long text without spaces."""
    base = [prose(i, 80 + 15 * i) for i in range(12)]
    long_one = prose(99, 60000)
    return [*base, base[3], base[3], base[5] + " x", base[7].replace(" ", "\n", 3), None, "", " \n\t ", "one", "two words",
            f"{base[1]} {PASSAGE}. {base[2]}", PASSAGE, f"É {PASSAGE} ü", "é" * 300, "é" * 300, "a" * 5000, long_one,
            long_one[1000:200000], "Same line\nSame line\n  \nSame line", "ABC def ghi jkl"]


def documents(spark, rows=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = texts() if rows is None else rows
    return spark.createDataFrame(
        [(i * 3 % 97 + 100 * (i // 97), t, None, None if i % 5 == 0 else f"s{i % 3}", None, i, i, "x")
         for i, t in enumerate(rows)], SCHEMA)
