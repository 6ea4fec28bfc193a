"""Small made-up documents for the corpus operators, odd rows included."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row long, key string"


def documents(seed=3, n=60):
    """Random texts of few words, with copies, near copies and awkward rows."""
    r = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["É,", "Don't", "x-1", "ß"]
    passage = " ".join(r.choice(words) for _ in range(45))
    texts = []
    for i in range(n):
        body = [r.choice(words) for _ in range(r.randrange(1, 120))]
        if i % 7 == 0:
            body.insert(len(body) // 2, passage)
        for k in range(10, len(body), 17):
            body[k] += "\n"
        texts.append(" ".join(body))
    near = texts[0].split(" ")
    near[3] = "changed"
    texts += [texts[0], texts[0], " ".join(near), "", None, " \n\t", "one", "tab\tand  blanks\n"]
    texts += ["again and again " * 40, "long " + "text " * 20_000]
    texts += [f"own {i}\n  Shared Line \n\nend {i}" for i in range(12)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], (None, "no id"), (None, texts[0]), (7, "same id, other text")]
    return [(i, t, "en" if t else None, None, "clash", 1, "clash") for i, t in rows]


def frame(spark, rows=None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(3)
