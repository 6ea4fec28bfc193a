import random

import numpy as np
import pyarrow as pa
import xxhash

from contrail.llm.textbatch import BLANK_WORDS_LOWER, by_size, hash_spans, split_words


def test_words_and_hashes_equal_one_by_one():
    r = random.Random(1)
    texts = [b"", None, b" a  B \n", b"x" * 700 + b" y", b"\t"]
    texts += [bytes(r.choice(b"abc  \n\xc3\xa9Z") for _ in range(r.randrange(300))) for _ in range(200)]
    words = split_words(texts, BLANK_WORDS_LOWER)
    for i, text in enumerate(texts):
        own = range(words.first[i], words.first[i + 1])
        got = [words.joined[words.start[w] : words.end[w]].tobytes() for w in own]
        assert got == (text or b"").lower().split()
    for span in (0, 3, 11):
        end = words.end[np.minimum(np.arange(len(words.end)) + span, len(words.end) - 1)]
        want = [
            xxhash.xxh64_intdigest(words.joined[a:b].tobytes(), 42) for a, b in zip(words.start, end)
        ]
        assert hash_spans(words.joined, words.start, end, 42).tolist() == want
    assert [t for part in by_size(pa.array(texts, pa.binary()), 500) for t in part] == texts
