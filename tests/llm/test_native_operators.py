import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from pricelake.llm import merkle, mixing, sharding
from tests.llm.frames import PASSAGE, documents, odd_documents, rows


def test_new_shard_takes_rows_only_into_itself(spark):
    docs = documents(spark, [(i, f"text {i}") for i in range(3000)])
    placed = sharding.place_documents(docs).collect()
    assert {r["grown_shard"] for r in placed if r["grown_shard"] != r["shard"]} == {16}
    counts = Counter(r["shard"] for r in placed)
    assert set(counts) == set(range(16)) and min(counts.values()) > 120
    for shard, n in counts.items():
        assert sorted(r["slot"] for r in placed if r["shard"] == shard) == list(range(n))


def test_weight_change_moves_rows_only_in_and_out_of_that_subtree(spark):
    tree = sharding.even_tree(16)
    heavier = {**tree, "region-0": {**tree["region-0"], "rack-0": {0: 3.0, 1: 1.0, 2: 1.0, 3: 1.0}}}
    moved = spark.range(4000).select(
        sharding.shard_of(F.col("id"), tree).alias("old"), sharding.shard_of(F.col("id"), heavier).alias("new")
    ).where("old <> new").collect()
    assert moved and all(r["new"] < 8 for r in moved)


def test_sharding_odd_rows(spark):
    placed = sharding.place_documents(odd_documents(spark)).collect()
    assert len(placed) == 10 and all(r["shard"] in range(16) for r in placed)
    assert {(r["size"], r["text_crc32"]) for r in placed if r["doc_id"] in (1, 2)} == {(1, 0)}
    assert sharding.place_documents(documents(spark, [])).count() == 0


def water_fill(sizes, weights=(5, 2, 1), most=3):
    """Targets by repeated resharing, source by source."""
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    capped, left = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        share = {s: (left - sum(capped.values())) * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return {**capped, **share}
        capped |= {s: most * sizes[s] for s in over}


def test_mix_targets_and_totals(spark):
    docs = [(i, "w " * (1 + i % 7), s) for i, s in enumerate(["a"] * 40 + ["b"] * 900 + ["c"] * 300 + [None] * 500)]
    mixed = mixing.mix(documents(spark, docs)).select("source", "mix.*").collect()
    taken, sizes, targets = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        assert 0 <= r["times"] <= 3
        taken[r["source"]] += r["size"] * r["times"]
        sizes[r["source"]] += r["size"]
        targets[r["source"]] = r["target"]
    for source, target in water_fill(sizes).items():
        assert abs(targets[source] - target) < 1e-6
        assert abs(taken[source] - target) <= 7


def test_mix_splits_sources_without_own_ids(spark):
    docs = [(i, f"text {i}", "a") for i in range(400)] + [(None, f"text {i}", "b") for i in range(400)] + [(7, f"text {i}", "c") for i in range(400)]
    mixed = mixing.mix(documents(spark, docs)).groupBy("source").agg(
        F.sum(F.col("mix.size") * F.col("mix.times")).alias("taken"), F.first("mix.target").alias("target")
    ).collect()
    assert len(mixed) == 3 and all(abs(r["taken"] - r["target"]) <= 2 for r in mixed)


def test_mix_odd_rows(spark):
    mixed = mixing.mix(odd_documents(spark))
    assert mixed.count() == 10 and mixed.columns[:-1] == odd_documents(spark).columns
    assert mixing.mix(documents(spark, [])).count() == 0
    assert rows(mixing.mix(documents(spark, [(1, None), (2, "")])), "mix.size", "mix.times") == [(0, 0), (0, 0)]


def test_merkle_pieces_give_the_text_again(spark):
    docs = odd_documents(spark).select(F.coalesce("text", F.lit("")).alias("text"))
    assert docs.where(F.array_join(merkle.paragraphs(F.col("text")), "") != F.col("text")).count() == 0


def test_merkle_equality_and_located_edits(spark):
    lines = [f"Paragraph number {i} says something of its own." for i in range(40)]
    edited = lines[:20] + ["This one was rewritten."] + lines[21:]
    pair = spark.createDataFrame([("\n".join(lines), "\n".join(edited))], "a string, b string").select(
        merkle.fingerprint(F.col("a")).alias("a"), merkle.fingerprint(F.col("b")).alias("b")
    )
    found = pair.select(
        merkle.changed_paragraphs(F.col("a"), F.col("b")).alias("changed"), merkle.likeness(F.col("a"), F.col("b")).alias("near"),
        merkle.likeness(F.col("a"), F.col("a")).alias("same"), merkle.changed_paragraphs(F.col("a"), F.col("a")).alias("none"),
    ).first()
    assert found["changed"] == [hashlib.md5((lines[20] + "\n").encode()).hexdigest()[:8]]
    assert found["same"] == 1.0 and found["none"] == [] and 0.95 < found["near"] < 1


def test_merkle_fingerprint_depends_on_the_text_only(spark):
    made = odd_documents(spark).select(F.coalesce("text", F.lit("")).alias("t"), merkle.fingerprint(F.col("text")).alias("f"))
    assert made.distinct().count() == made.select("t").distinct().count() == made.select("f").distinct().count()
    assert PASSAGE


def test_documents_without_words_keep_to_the_limit(spark):
    docs = documents(spark, [(i, "", "a") for i in range(40)] + [(50, PASSAGE, "a"), (51, PASSAGE * 50, "b")])
    times = {r.doc_id: r.mix.times for r in mixing.mix(docs).collect()}
    assert times[50] == 3 and max(times.values()) == 3


def test_slots_stay_gapless_when_groups_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_GROUPS", 1)
    monkeypatch.setattr(sharding, "SLOT_ROWS", 20)
    rows = spark.range(300).selectExpr("id", "id % 3 AS shard")
    found = sharding.number_in_shard(rows, "shard", ["id"]).collect()
    for shard in range(3):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(100))
