"""Word, shingle and rule counts against plain Python on odd texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings, strategies as st

from railyard.llm import quality_rules, quality_trees
from railyard.llm.text_arrays import WORD, shingles, text_blocks

TEXTS = st.lists(st.text(alphabet="ab \n\té中&|\x00 ", max_size=40), min_size=1, max_size=8)


def blocks(texts, size=1 << 20):
    return [b for _, b in text_blocks(pa.array(texts, pa.string()), size)]


@settings(deadline=None, max_examples=150)
@given(TEXTS, st.integers(1, 60))
def test_counts_match_plain_python(texts, size):
    found = np.concatenate([np.stack(quality_rules.counts(b), 1) for b in blocks(texts, size)])
    for text, row in zip(texts, found):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert row.tolist() == [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]


@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_shingles_are_equal_where_their_words_are(texts):
    block = blocks(texts)[0]
    words = block.runs(WORD)
    at, hashes = shingles(words)
    split = [re.findall(r"[^\x20\x09-\x0D]+", t) for t in texts]
    expected = [tuple(w[i:i + 5]) for w in split for i in range(max(len(w) - 4, min(len(w), 1)))]
    assert len(expected) == len(hashes)
    assert len(set(expected)) == len(set(hashes.tolist())) == len(set(zip(expected, hashes.tolist())))


def test_trees_learn_an_interaction_and_survive_constant_columns():
    x = np.random.default_rng(1).random((2000, 3))
    x[:, 2] = 7
    y = ((x[:, 0] > 0.5) != (x[:, 1] > 0.5)).astype(float)
    model = quality_trees.fit_trees(x[:1500], y[:1500])
    assert ((quality_trees.score_trees(model, x[1500:]) > 0.5) == (y[1500:] > 0)).mean() > 0.95
    empty = quality_trees.fit_trees(np.zeros((0, 3)), np.zeros(0))
    assert quality_trees.score_trees(empty, x[:2]).tolist() == [0.5, 0.5]
