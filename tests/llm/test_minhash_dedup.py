"""MinHash groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

from random import Random

from text_samples import no_documents, odd_documents, odd_texts, prose

from turnstile.llm import minhash_dedup


def plain_groups(texts, size):
    """Set size and smallest reachable id of every document, by comparing all pairs."""
    sets = {}
    for i, text in texts:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = [w for w in lower.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return {i: (len(sets[i]), root[i]) for i in sets}


def edited(text, r, share):
    return " ".join(f"w{r.random()}" if r.random() < share else word for word in text.split(" "))


def test_groups_equal_all_pairs(spark):
    r = Random(1)
    texts = [(i, prose(i, 150)) for i in range(40)]
    for i in range(40, 260):  # copies with edits around the threshold, some of them copies of copies
        texts.append((i, edited(r.choice(texts)[1], r, r.choice([0, 0.01, 0.02, 0.03, 0.05]))))
    texts += [(300, None), (301, ""), (302, "one two"), (303, "ONE  two"), (304, "one two three")]
    found = minhash_dedup.link_near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 4).collect()
    assert {x.doc_id: (x.n_shingles, x.component_id) for x in found} == plain_groups(texts, 4)
    assert all(x.kept == (x.doc_id == x.component_id) for x in found) and len(found) == len(texts)


def test_odd_rows(spark):
    found = minhash_dedup.link_near_duplicates(odd_documents(spark)).collect()
    assert len(found) == len(odd_texts())
    group = {x.doc_id: x.component_id for x in found if x.doc_id is not None}
    assert group[8] == group[9] == group[10] == 7 and group[1] == 1 and group[3] == 3
    assert not any(x.kept for x in found if x.doc_id is None)
    assert minhash_dedup.link_near_duplicates(no_documents(spark)).collect() == []


def test_one_id_with_several_texts_ties_them(spark):
    a, b = prose(1, 100), prose(2, 100)
    rows = spark.createDataFrame([(5, a), (5, b), (1, a), (9, b)], "doc_id long, text string")
    assert {x.component_id for x in minhash_dedup.link_near_duplicates(rows).collect()} == {1}
