"""Components of near copies against a comparison of all pairs of texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scanvault.llm import odd_sketches
from scanvault.llm.odd_sketches import near_copies


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 3]) for i in range(max(1, len(words) - 2))} if words else set()


def expected(texts):
    """Size of the set and smallest connected index for every text."""
    sets = list(map(grams, texts))
    low = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 85 * len(a | b) and low[i] != low[j]:
                new, old = sorted((low[i], low[j]))
                low = [new if x == old else x for x in low]
    return {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, low))}


def changed(words, places, mark):
    return " ".join(f"{mark}{i}" if i in places else w for i, w in enumerate(words))


def test_components_match_a_comparison_of_all_pairs(documents, prose):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "ONE", "one two", "One\ttwo", "É one", "é one", "a b a b a b a b", prose(2)]
    for size in (12, 30, 60, 200, 700):
        for _ in range(8):
            words = prose(size).split()
            for share in (0, 0.01, 0.02, 0.026, 0.03, 0.05):
                texts.append(changed(words, rng.sample(range(size), round(share * size)), f"x{rng.random()}_"))
    rng.shuffle(texts)
    extra = documents(texts).withColumns({"row": F.lit(1), "n": F.lit(2), "component_id": F.lit(3), "keys": F.lit("k")})
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies(extra).collect()}
    assert got == expected(texts)


def test_a_chain_of_small_changes_is_one_component(documents, prose):
    words, texts = prose(300).split(), []
    for i in range(60):  # neighbours are near copies, the ends share little
        words[5 * i] = f"new{i}"
        texts.append(" ".join(words))
    out = near_copies(documents(texts)).collect()
    assert {r.component_id for r in out} == {0}


def test_variants_join_a_text_that_is_not_the_lowest_of_its_band(documents, prose):
    words = prose(304).split()
    rng = random.Random(5)
    # each variant is near the whole text, but not near the other variants
    texts = [changed(words, rng.sample(range(2, 300, 4), 7), f"v{i}_") for i in range(300)] + [" ".join(words)]
    out = near_copies(documents(texts)).collect()
    assert expected(texts) == {r.doc_id: (r.n_shingles, r.component_id) for r in out}
    assert {r.component_id for r in out} == {0}


def test_null_ids_repeated_rows_and_long_texts(documents, prose):
    long = prose(300_000)
    texts = [long, long + " more", "a b c", "a b c", "a b c", "x", None]
    out = near_copies(documents(texts, ids=[None, 9, None, 5, 5, None, None])).collect()
    assert sorted((str(r.doc_id), str(r.component_id)) for r in out) == sorted(
        [("None", "9"), ("9", "9"), ("None", "5"), ("5", "5"), ("5", "5"), ("None", "None"), ("None", "None")])
    assert near_copies(documents([])).count() == 0


@pytest.mark.parametrize("same", [0.5, 0.85, 0.95])
def test_sketches_differ_as_expected(same):
    rng = np.random.default_rng(1)
    both = rng.integers(0, 2**63, round(2000 * same)).astype(np.uint64)
    sides = [np.concatenate([both, rng.integers(0, 2**63, round(1000 * (1 - same))).astype(np.uint64)]) for _ in "ab"]
    samples = [odd_sketches.min_hashes(odd_sketches.mixed(s), np.array([0])) for s in sides]
    assert abs((samples[0] == samples[1]).mean() - same) < 0.08
    x, y = (odd_sketches.odd_sketches(s) for s in samples)
    apart = sum(int(v).bit_count() for v in (x ^ y).view(np.uint64)[0])
    assert (apart <= odd_sketches.differing_bits()) == (same >= 0.85)
