"""Small made-up corpora for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, digest int"


def docs(spark, rows):
    """Documents from (doc_id, text[, lang[, source]]), with extra columns whose names clash."""
    full = [(*r, *["en", "a"][len(r) - 2:], 0, "own", 1) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


def prose(seed, n, syllables=("ta", "ri", "mo", "ne", "lu", "so", "ki", "ve")):
    """``n`` made-up words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randint(1, 4))) for _ in range(n))


ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "one"), (4, "one"), (None, "one"), (5, "a b"), (6, prose(1, 30_000)),
       (7, prose(2, 60)), (8, prose(2, 60)), (9, "é 漢字 \U0001f600 " * 20, None, None)]
