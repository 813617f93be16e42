"""Operators that learn from or compare documents, and the corpus pipeline."""

from __future__ import annotations

import corpus_pipeline
import numpy as np
from pyspark.sql import functions as F
from text_samples import no_documents, odd_documents, odd_texts, prose
from xxhash import xxh64_intdigest

from turnstile.llm import decontaminate, language_id, quality_knn, queries, simhash_dedup


def plain_fingerprint(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(bits):
    """Smallest id reachable over fingerprints within two bits, by comparing all pairs."""
    root = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if (bits[a] ^ bits[b]).bit_count() <= 2 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_all_pairs(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    bits = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    found = simhash_dedup.link_near_duplicates(docs).collect()
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{b:016x}" for i, b in bits.items()}
    assert {r.doc_id: r.component_id for r in found} == plain_components(bits)


def test_chains_of_fingerprints_are_linked(spark):
    rng = np.random.default_rng(0)
    bits = {}
    for start in range(0, 300, 10):
        value = int(rng.integers(0, 1 << 63))
        for i in range(10):  # each differs from the one before by 0 to 3 bits
            bits[start + i] = value
            for b in rng.choice(64, i % 4, replace=False):
                value ^= 1 << int(b)
    first = {}
    for i, b in bits.items():
        first.setdefault(b, i)
    nodes = spark.createDataFrame([(i, simhash_dedup.signed(b)) for b, i in first.items()], "node long, bits long")
    roots = {r.node: r.root for r in simhash_dedup.component_of(simhash_dedup.close_links(nodes, 2)).collect()}
    expected = plain_components({i: b for b, i in first.items()})
    assert {i: roots.get(i, i) for i in expected} == expected


def test_one_document_of_each_group_stays(spark):
    docs = odd_documents(spark)
    kept = simhash_dedup.drop_near_duplicates(docs)
    ids = sorted(r.doc_id for r in kept.where("doc_id IS NOT NULL").collect())
    bits = {i: plain_fingerprint(t) for i, t in odd_texts() if i is not None}
    assert ids == sorted(set(plain_components(bits).values()))
    # The empty text without id goes, since documents with ids are empty too; the other one has no copy.
    assert [r.text for r in kept.where("doc_id IS NULL").collect()] == [prose(3, 80)] and kept.columns == docs.columns
    unnamed = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    groups = plain_components(dict(enumerate(plain_fingerprint(text) for _, text in odd_texts())))
    assert simhash_dedup.drop_near_duplicates(unnamed).count() == len(set(groups.values()))
    assert simhash_dedup.drop_near_duplicates(no_documents(spark)).count() == 0


def test_benchmark_passages_are_found(spark):
    items = [(i, prose(100 + i, 40)) for i in range(5)] + [(9, None), (10, "too short")]
    words = items[0][1].split()
    edited = " ".join([*words[:-1], "other"])
    docs = [
        (1, prose(7, 200) + " " + items[1][1] + " " + prose(8, 200)), (2, edited), (3, prose(9, 300)), (4, None), (4, None), (5, ""),
        (6, " ".join(items[2][1].split()[:15]) + prose(10, 50)), (7, items[3][1].upper()), (7, items[3][1]),
        (None, prose(11, 30) + " " + items[4][1]), (None, prose(12, 60)), (None, None),
    ]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, doc_id string")
    found = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.benchmark_matches(docs, items).collect()}
    assert set(found) == {(1, 1), (2, 0), (7, 3)}
    assert found[1, 1] == found[7, 3] == 1 and 0.8 <= found[2, 0] < 1
    left = decontaminate.drop_contaminated(docs, items).collect()
    assert sorted(r.doc_id for r in left if r.doc_id) == [3, 4, 4, 5, 6]
    assert {r.text for r in left if r.doc_id is None} == {prose(12, 60), None}
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    assert decontaminate.benchmark_matches(docs.limit(0), items).count() == 0


def test_quality_of_held_out_documents(spark, medium):
    scored = queries.document_quality(spark, medium).where("held_out")
    judged = scored.join(spark.read.parquet(f"{medium}/labels.parquet"), "doc_id").where("quality IS NOT NULL")
    right, constant = judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.avg("quality")).first()
    assert right > 0.9 and right > max(constant, 1 - constant)


def test_language_of_held_out_documents(spark, medium):
    found = queries.document_languages(spark, medium).where("held_out AND lang_pred <> 'und'")
    judged = found.join(spark.read.parquet(f"{medium}/documents.parquet").where("lang IS NOT NULL"), "doc_id")
    assert judged.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("int"))).first()[0] > 0.95


def test_classifiers_handle_odd_rows(spark):
    docs = odd_documents(spark)
    labels = spark.createDataFrame([(i, i % 2) for i in range(1, 18)] + [(99, None)], "doc_id long, quality int")
    for known in (labels, labels.limit(0)):
        scored = quality_knn.score_texts(docs, known, docs.columns).collect()
        assert len(scored) == len(odd_texts()) and all(0 <= r.score <= 1 for r in scored)
    named = docs.withColumn("lang", F.when(F.col("doc_id") > 5, F.lit("xx")))
    for known in (named, named.limit(0)):
        found = {r.doc_id: r.lang_pred for r in language_id.predict_language(docs, known).collect()}
        assert found[1] == found[2] == found[3] == "und"
    assert language_id.predict_language(no_documents(spark), named).count() == 0


def test_pipeline_keeps_columns_and_packs_what_is_left(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    left = docs
    for _, step in corpus_pipeline.STAGES[:-1]:
        after = step(spark, left, small)
        assert after.columns == docs.columns and 0 < after.count() <= left.count()
        left = corpus_pipeline.stage(after, "test-step")
    packed = corpus_pipeline.run(spark, small)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in left.collect()}
