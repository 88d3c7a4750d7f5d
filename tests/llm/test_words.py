import re

import numpy as np
import pyarrow as pa

from glucoflow.llm.words import WordHasher, runs, shingle_hashes, text_buffers

TEXTS = ["the cat sat", "", None, "cat", "a-b the", "é the\nthe", " . ", "x " * 9, "the"]


def test_equal_words_and_only_they_share_a_hash():
    for punctuation, pattern in ((False, r"[0-9A-Za-z\x80-\U0010ffff]+"), (True, r"[^\x20\x09-\x0D]+")):
        data, offsets = text_buffers(pa.array(TEXTS))
        got, bounds = WordHasher(punctuation)(data, offsets)
        words = [re.findall(pattern, t or "") for t in TEXTS]
        assert np.diff(bounds).tolist() == [len(w) for w in words]
        flat = sum(words, [])
        assert len({(w, h) for w, h in zip(flat, got.tolist())}) == len(set(flat)) == len(set(got.tolist()))


def test_hashes_do_not_depend_on_the_run():
    data, offsets = text_buffers(pa.array(TEXTS).slice(0, 9))
    whole = WordHasher()(data, offsets)[0]
    parts = [WordHasher()(data, offsets[a : b + 1])[0] for a, b in runs(offsets, 8)]
    assert np.array_equal(whole, np.concatenate(parts))


def test_shingles():
    data, offsets = text_buffers(pa.array(["a b c d e f", "b c d e f", "a b", "", "a b c"]))
    h, bounds = shingle_hashes(*WordHasher()(data, offsets), 5)
    assert np.diff(bounds).tolist() == [2, 1, 1, 0, 1]
    assert h[1] == h[2] and len(set(h.tolist())) == 4
