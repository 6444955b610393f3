import random

import numpy as np
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pricelake.llm import components, lines, simhash
from tests.llm.frames import PASSAGE, documents, odd_documents, rows


def groups_of(items, linked):
    """Smallest reachable member of every item, by brute force."""
    name = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(name[a], name[b])
            if name[a] != low or name[b] != low:
                name[a] = name[b] = low
                changed = True
    return name


def test_simhash_counts_votes_bit_by_bit():
    text = "One two\tTHREE four\x0bfive two three four five"
    words = [w.lower() for w in text.replace("\t", " ").replace("\x0b", " ").split(" ")]
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text) % (1 << 64) == want
    assert simhash.simhash("") == simhash.simhash(" \n") == 0
    assert simhash.simhash("Two words") % (1 << 64) == xxh64_intdigest("two words", 42)


def near_fingerprints():
    draw = random.Random(5)
    made = set()
    for _ in range(60):
        item = draw.getrandbits(64)
        for _ in range(draw.randrange(1, 8)):
            made.add(item)
            for _ in range(draw.randrange(1, 4)):
                item ^= 1 << draw.randrange(64)
    return [x - (1 << 64) if x >> 63 else x for x in made]


def test_bk_tree_finds_what_brute_force_finds():
    items = near_fingerprints()
    tree = simhash.BKTree()
    for item in items:
        tree.add(item)
    for radius in (0, 2, 5):
        for item in items[:40]:
            want = {x for x in items if ((x ^ item) & (1 << 64) - 1).bit_count() <= radius}
            assert set(tree.near(item, radius)) == want


def test_links_connect_all_near_fingerprints(spark):
    items = near_fingerprints()
    pairs = [(a, b) for a in items for b in items if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2]
    want = groups_of(items, pairs)
    links = simhash.fingerprint_links(spark.createDataFrame([(i,) for i in items], "bits long"))
    found = {r["node"]: r["component"] for r in components.connected(links).collect()}
    assert pairs and {i: found.get(i, i) for i in items} == want


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 50)] + [(7, 7)]
    found = components.connected(spark.createDataFrame(links, "a long, b long"))
    want = [(i, 0) for i in range(201)] + [(1000 + i, 1000) for i in range(50)]
    assert rows(found, "node", "component") == sorted(want, key=str)


def test_near_duplicates_of_odd_rows(spark):
    found = rows(simhash.near_duplicates(odd_documents(spark)), "doc_id", "component_id")
    assert len(found) == 10
    assert {c for d, c in found if d in (1, 2, 3)} == {1}
    kept = simhash.without_copies(odd_documents(spark))
    assert rows(kept, "doc_id") == sorted([(1,), (4,), (6,), (7,), (7,), (None,)], key=str)
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def key_of(line):
    return line.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})


def kept_lines(docs):
    holders = {}
    for doc_id, text in docs:
        for line in text.split("\n"):
            holders.setdefault(key_of(line), set()).add(doc_id)
    return {
        doc_id: "\n".join(x for x in text.split("\n") if len(key_of(x)) < 10 or min(holders[key_of(x)]) == doc_id)
        for doc_id, text in docs
    }


def test_shared_lines_stay_in_the_first_document(spark):
    docs = [(1, "Shared line of text\nown line one here\nshort\n"), (2, "  shared LINE of text \r\nshort\nÄ shared line"),
            (3, "own twice own\nown twice own\nä shared line\nÄ shared line"), (4, "")]
    found = dict(rows(lines.dedup_lines(documents(spark, docs)), "doc_id", "text"))
    assert found == kept_lines(docs)
    odd = lines.dedup_lines(odd_documents(spark))
    assert odd.count() == 10 and set(odd.columns) == {*odd_documents(spark).columns, "lines"}
    assert lines.dedup_lines(documents(spark, [])).count() == 0


def test_texts_of_many_lines_take_time_in_proportion(spark):
    text = "\n".join(f"one of many numbered lines: {i}" for i in range(300_000))
    docs = documents(spark, [(1, text), (2, text + "\nand one of its own"), (3, "one of many numbered lines: 7\nanother")])
    found = lines.dedup_lines(docs.withColumn("lines", F.lit("replaced")))
    assert rows(found, "doc_id", "lines.total", "lines.dropped") == [(1, 300_000, 0), (2, 300_001, 300_000), (3, 2, 1)]
    assert rows(found.where("doc_id > 1"), "text") == [("and one of its own",), ("another",)]


def test_common_lines_are_looked_up_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_KEYS", 5)
    monkeypatch.setattr(lines, "LOOKED_UP", 7)
    docs = [(i, f"A line in all documents\nheld by about ten: {i % 9}\nall alone: {i}") for i in range(90)]
    assert dict(rows(lines.dedup_lines(documents(spark, docs)), "doc_id", "text")) == kept_lines(docs)


def test_deleting_documents_brings_lines_back(spark):
    docs = documents(spark, [(1, PASSAGE), (2, PASSAGE), (3, "another shared line\nx"), (4, "another shared line"), (5, PASSAGE)])
    references = lines.line_references(docs)
    before = lines.shared_lines(references)
    filters = lines.build_filters(before)
    left = lines.without_documents(references, spark.createDataFrame([(1,), (3,)], "doc_id long"))
    after = lines.shared_lines(left)
    assert rows(after, "holders", "first_doc") == [(2, 2)]
    updated = lines.update_filters(filters, before, after)
    held = lines.CuckooFilter.from_bytes(bytes(updated.first()["filter"]))
    assert (held.slots > 0).sum() == 1
    assert rows(lines.lines_to_drop(left, after, updated), "doc_id") == [(5,)]


def test_cuckoo_filter_holds_and_forgets():
    keys = np.random.default_rng(3).integers(-(2**62), 2**62, 20_000)
    made = lines.CuckooFilter.sized_for(len(keys))
    assert made.insert(keys) and made.contains(keys).all()
    made = lines.CuckooFilter.from_bytes(made.to_bytes())
    made.delete(keys[:5000])
    assert made.contains(keys[5000:]).all() and made.contains(keys[:5000]).mean() < 0.01
    assert not lines.CuckooFilter.sized_for(100).insert(keys)
    assert F
