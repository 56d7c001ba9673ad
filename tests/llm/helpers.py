"""Small made-up corpora and plain versions of what the operators compute."""

import random
import re

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n)]
    return " ".join(w.capitalize() + "." if i % 9 == 8 else w for i, w in enumerate(words))


def documents(spark, texts: dict, extra: str = ""):
    """A documents table with the given texts; ``extra`` adds a column of that name."""
    rows = [(k, t, None, f"src{(k or 0) % 3}" if k != 7 else None, len(t or "")) for k, t in texts.items()]
    frame = spark.createDataFrame(rows, SCHEMA)
    return frame.selectExpr("*", f"1 as `{extra}`") if extra else frame


ODD_TEXTS = {1: None, 2: "", 3: " \t\n", 4: "one", 5: "one two three", 6: "é ß 日本 😀", 7: "x" * 300_000, 8: "same words " * 20_000}
