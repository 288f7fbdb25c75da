"""Small made-up texts and plain versions of what the operators compute."""

import random
import re

WORDS = "alpha beta gamma delta stone river cloud paper green seven north light table horse music bread".split()


def text(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randrange(40)) for _ in range(n))


def documents(spark, texts, first=0):
    """A table with a column that clashes with names used inside the operators."""
    rows = [(i + first, t, "x", "s", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, source string, n long")


def words(value):
    return [w for w in re.split(r"[\x20\x09-\x0D]+", value or "") if w]
