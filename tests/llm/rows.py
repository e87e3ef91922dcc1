"""Small document tables made up for these tests, with the odd rows every operator must take."""

import random

LONG = "word " * 30_000 + "end"


def documents(spark, rows):
    """A documents table of (doc_id, text) rows, with the other columns and a clashing extra."""
    full = [(i, t, "en", "src0", len(t or ""), "x") for i, t in rows]
    return spark.createDataFrame(
        full, "doc_id long, text string, lang string, source string, n_chars long, start string"
    ).repartition(3)


def odd_rows():
    return [(1, None), (2, ""), (3, "  \n\t "), (4, LONG), (5, "one"), (5, "one"), (None, "one two"), (6, "é ’ \x1c ß.")]


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return [pick.choice("abcdefgh") + pick.choice("aeiou") * pick.randint(1, 3) + pick.choice("nrst") for _ in range(n)]
