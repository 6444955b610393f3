import random

import numpy as np

from pricelake.llm import minhash
from tests.llm.frames import documents, odd_documents, rows
from tests.llm.test_duplicates import groups_of


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def edited_texts():
    """Made-up texts and copies of them with more and more words changed."""
    draw = random.Random(11)
    common = " ".join(f"common{i}" for i in range(60))
    texts = []
    for _ in range(25):
        words = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([2, 4, 5, 30, 90, 300]))]
        if draw.random() < 0.5:
            words += common.split()
        for _ in range(draw.randrange(1, 9)):
            texts.append(" ".join(words))
            for _ in range(draw.randrange(3)):
                words[draw.randrange(len(words))] = f"e{draw.randrange(10**6)}"
    return texts


def test_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 2000)
    texts = edited_texts()
    sets = [shingles(t) for t in texts]
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if similar(sets[a], sets[b])]
    want = groups_of(range(len(texts)), linked)
    found = minhash.near_duplicates(documents(spark, list(enumerate(texts))))
    assert rows(found, "doc_id", "n_shingles", "component_id") == sorted(
        ((i, len(sets[i]), want[i]) for i in range(len(texts))), key=str)


def test_block_links_connect_all_similar_sets():
    sets = [np.sort(s) for s in minhash.shingle_sets(edited_texts()) if len(s)]
    pairs = [(a, b) for a in range(len(sets)) for b in range(a) if similar(set(sets[a].tolist()), set(sets[b].tolist()))]
    links = minhash.block_links(sets, 0)
    assert groups_of(range(len(sets)), links) == groups_of(range(len(sets)), pairs) and len(links) < len(sets)
    half = len(sets) // 2
    across = [(a, b) for a, b in pairs if b < half <= a]
    assert groups_of(range(len(sets)), minhash.block_links(sets, half)) == groups_of(range(len(sets)), across)


def test_shingles_ignore_ascii_case_and_white_space_only():
    one, two, three, short, empty = minhash.shingle_sets(["A b\tC d e", "a B c  D E", "a b c d É", "a b", " \n"])
    assert one.tolist() == two.tolist() and len(one) == 2 and len(np.intersect1d(one, three)) == 1
    assert len(short) == 1 and len(empty) == 0


def test_odd_documents(spark):
    found = rows(minhash.near_duplicates(odd_documents(spark)), "doc_id", "n_shingles", "component_id")
    assert len(found) == odd_documents(spark).count()
    assert {(1, 0, 1), (2, 0, 2), (3, 0, 3), (4, 57, 4), (5, 60, 4), (6, 1, 6)} <= set(found)
    assert minhash.near_duplicates(documents(spark, [])).count() == 0
