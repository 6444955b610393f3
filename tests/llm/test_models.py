import math
import os
import sys
import time
import zipfile
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pricelake.llm import archives, decontamination, tokens, toxicity
from tests.llm.frames import PASSAGE, documents, odd_documents, rows

VOCABULARY = "byte_bpe_50k.json"


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    texts = ["", "Hello  world\n\n  it's 1234 o'clock!!", "<|endoftext|>x<|endoftext|>", "日本語 🙂 naïve   　x", "''s 'LL 's", PASSAGE * 30]
    docs = documents(spark, list(enumerate(texts)))
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert [n for _, n in rows(tokens.count_document_tokens(docs, path), "doc_id", "n_tokens")] == want
    assert tokens.count_document_tokens(odd_documents(spark), path).count() == 10


# Items and answers made up for the test.
ITEMS = [(1, "The quick brown fox jumps over the lazy dog near the old river bank today", None),
         (2, "Which metal melts at the lowest temperature of all known elements", "Mercury is liquid at room temperature"),
         (3, "", None), (4, None, None)]


def test_leaks_need_question_and_answer(spark):
    items = spark.createDataFrame(ITEMS, "item_id long, text string, answer string")
    fox, metal, answer = ITEMS[0][1], ITEMS[1][1], ITEMS[1][2]
    docs = documents(spark, [
        (1, f"{PASSAGE} {fox.upper()}! {PASSAGE}"), (2, f"{metal}? {PASSAGE}"), (3, f"{metal}? {answer}."), (4, PASSAGE * 20), (5, None),
        (6, f"{metal}? {PASSAGE * 20} Answers: {answer}."),
    ])
    assert rows(decontamination.contaminated(docs, items), "doc_id", "item_id") == [(1, 1), (3, 2), (6, 2)]
    assert decontamination.contaminated(docs, items.limit(0)).count() == 0
    assert decontamination.contaminated(odd_documents(spark), items).count() == 0


def test_block_bounds_lose_no_item():
    draw = np.random.default_rng(2)
    items = [(i, " ".join(f"w{x}" for x in draw.zipf(1.3, 30) % 500), "") for i in range(300)]
    index = decontamination.ItemIndex(items)
    for _ in range(30):
        known = np.unique(draw.integers(1, len(index.terms) + 1, 150))
        scores = Counter()
        for (term, _), held in index.postings.items():
            if term in known:
                for item, impact in held:
                    scores[item] += impact
        want = {i for i, s in scores.items() if s >= decontamination.REACHED}
        assert {i for i, _ in index.search(known)} == want


def test_leaks_equal_a_search_without_index():
    draw = np.random.default_rng(3)

    def text(n):
        return [f"w{x}" for x in draw.zipf(1.3, n) % 300]

    items = [(i, text(draw.integers(1, 40)), text(draw.integers(0, 8))) for i in range(120)]
    index = decontamination.ItemIndex([(i, " ".join(q), " ".join(a)) for i, q, a in items])

    def share(part, words):
        n = min(5, len(part))
        runs = {tuple(part[i : i + n]) for i in range(len(part) - n + 1)}
        return len(runs & {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}) / len(runs)

    found = 0
    for _ in range(60):
        words = text(200)
        for i in draw.integers(0, len(items), 3):
            _, question, answer = items[i]
            question = [w if draw.random() > 0.02 else "changed" for w in question]
            at = draw.integers(0, len(words))
            words = answer * int(draw.integers(0, 2)) + words[:at] + question + words[at:]
        passages = [words[s : s + index.passage] for s in range(0, max(1, len(words) - index.passage + index.step), index.step)]
        want = [i for i, q, a in items if max(share(q, p) for p in passages) >= 0.8 and (not a or share(a, words) >= 0.8)]
        assert [leak["item_id"] for leak in index.leaks(" ".join(words))] == want
        found += len(want)
    assert found > 60


def test_toxicity_on_held_out_documents(spark):
    draw = np.random.default_rng(7)
    plain = [f"plain{i}" for i in range(300)]
    # Harmless stand-ins for abusive words.
    rude = ["grumble", "blarg", "snarf"]
    rowset = []
    for i in range(1500):
        toxic, spam = i % 6 == 0, i % 5 == 0
        words = list(draw.choice(plain, 40)) + list(draw.choice(rude, 2)) * toxic + ["buynow"] * spam
        rowset.append((i, " ".join(words), toxic, spam))
    docs = documents(spark, [r[:2] for r in rowset])
    labels = spark.createDataFrame([(i, int(s), int(t)) for i, _, t, s in rowset if i < 900], "doc_id long, spam int, toxic int")
    found = rows(toxicity.score_toxicity(docs, labels, ("spam", "toxic")).where("doc_id >= 900"), "doc_id", "toxicity.toxic", "toxicity.spam")
    assert all((t > 0.5) == (i % 6 == 0) and (s > 0.5) == (i % 5 == 0) for i, t, s in found)
    assert toxicity.score_toxicity(odd_documents(spark), labels.limit(0), ("spam", "toxic")).count() == 10


def test_one_telling_word_suffices_in_every_language(spark):
    """Labelled toxic documents hold three telling words, the held-out ones just one."""
    draw = np.random.default_rng(3)
    rowset = []
    for i in range(3000):
        # Made-up languages; every tenth document is in the smaller one.
        lang, toxic = "small" if i % 10 == 0 else "large", i % 7 == 0
        words = list(draw.choice([f"{lang}plain{chr(97 + a)}{chr(97 + b)}" for a in range(20) for b in range(10)], 40))
        telling = [f"{lang}rude{chr(97 + a)}" for a in range(6)]
        rowset.append((i, " ".join(words + list(draw.choice(telling, 3 if i < 2000 else 1, replace=False)) * toxic), lang, toxic))
    labels = spark.createDataFrame([(i, 1, int(t)) for i, _, _, t in rowset if i < 2000], "doc_id long, quality int, toxic int")
    scored = toxicity.score_toxicity(documents(spark, [r[:2] for r in rowset]), labels).where("doc_id >= 2000")
    found = dict(rows(scored, "doc_id", "toxicity.is_toxic"))
    for lang in ("small", "large"):
        assert np.mean([found[i] for i, _, of, t in rowset[2000:] if of == lang and t]) >= 0.9
    assert np.mean([found[i] for i, _, _, t in rowset[2000:] if not t]) <= 0.02


PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([
        (1, "http://a/é b", "<p>é\r\n\r\nx</p>"), (2, None, "<p>é\r\n\r\nx</p>"), (3, "http://c\r\nX: y", None), (4, "d", ""), (None, "e", "own"),
    ], PAGES)
    packages = archives.write_packages(pages, str(tmp_path / "packed"), "2024-01-01T00:00:00Z")
    found = archives.read_records(archives.package_index(packages))
    assert rows(found, "page_id", "record_type", "payload_bytes", "refers_to") == sorted([
        (1, "response", 14, None), (2, "revisit", 14, 1), (3, "response", 0, None), (4, "revisit", 0, 3), (None, "response", 3, None),
    ], key=str)
    assert {bytes(r[0]).decode() for r in found.where("payload IS NOT NULL").select("payload").collect()} == {"<p>é\r\n\r\nx</p>", "", "own"}
    empty = archives.write_packages(pages.limit(0), str(tmp_path / "none"), "2024-01-01T00:00:00Z")
    assert archives.read_records(archives.package_index(empty)).count() == 0


@pytest.mark.parametrize("limit", [zipfile.ZIP64_LIMIT, 10])
def test_directory_in_both_forms(tmp_path, monkeypatch, limit):
    """A tiny limit makes the writer use the ZIP64 form for small files too."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", limit)
    path = tmp_path / "x.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.comment = b"a comment"
        z.writestr("one.txt", b"first member")
        z.writestr("two.txt", b"second" * 100, zipfile.ZIP_DEFLATED)
        z.writestr("three.txt", b"third member")
    with open(path, "rb") as f:
        members = archives.read_directory(f, path.stat().st_size)
        assert [(m.name, m.size) for m in members] == [("one.txt", 12), ("two.txt", 600), ("three.txt", 12)]
        f.seek(archives.data_offset(f, members[2]))
        assert f.read(12) == b"third member"
        with pytest.raises(ValueError):
            archives.data_offset(f, members[1])
