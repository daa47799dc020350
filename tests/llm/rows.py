"""Small tables made up for the tests, odd rows included."""

from __future__ import annotations

import random
import re

WORDS = "the of and license mit apache cc by gnu general public über 中文 a1 b2 one two three four five six".split()

SPACED = re.compile(r"[^\x20\x09-\x0d]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower(text: str | None) -> str:
    """A-Z in lower case, all else as it is."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def texts(n: int, seed: int = 5) -> list[str | None]:
    """Random texts with copies, near copies, very short and one very long text."""
    draw = random.Random(seed)
    made: list[str | None] = [None, "", " ", "\n\t", "...", "The", "THE of", "x" * 5000, "ẞ İ ﬁ", "a\x00b c\x1fd"]
    while len(made) < n:
        if draw.random() < 0.5 and len(made) > 12:
            words = (draw.choice(made[10:]) or "").split(" ")
            for _ in range(draw.randint(0, 2)):
                words[draw.randrange(len(words))] = draw.choice(WORDS)
        else:
            words = [draw.choice(WORDS) for _ in range(draw.randint(1, 60))]
        made.append(draw.choice([" ", " ", " ", ", "]).join(words))
    made.append(" ".join(draw.choice(WORDS) for _ in range(30_000)))
    return made


def documents(spark, n: int = 120, seed: int = 5):
    rows = [(i if i != 3 else None, t, f"n{i}") for i, t in enumerate(texts(n, seed))]
    return spark.createDataFrame(rows + rows[5:8], "doc_id long, text string, n_words string")
