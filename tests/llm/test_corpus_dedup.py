import hashlib
import random
import re
from collections import defaultdict

import pytest
from corpus_rows import documents, invented, spaced_words

from mortstat.llm import ngram_join
from mortstat.llm.exact_dedup import distinct_contents, exact_groups
from mortstat.llm.ngram_join import near_duplicates

TEXTS = [None, "", " \n", "a b", "ab", "A b", "a  b", "a b", "x" * 200_000, "x" * 200_000, "é", "é "]


def test_exact_groups_match_their_definition(spark):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub("[\x20\x09-\x0d]", "", t or "")].append(i)
    expected = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        digest = hashlib.sha256(content.encode()).hexdigest()
        expected |= {i: (i, keep, len(ids), i == keep, digest) for i in ids}
    for table_bytes in (1, 1 << 26):
        rows = exact_groups(documents(spark, TEXTS).repartition(3), table_bytes).collect()
        assert sorted(map(tuple, rows)) == sorted(expected.values())


def test_spilled_contents_are_counted_once():
    texts = [str(i % 700).encode() * 20 for i in range(3000)]
    records = ((t, hashlib.sha256(t).digest(), (i,), 1) for i, t in enumerate(texts))
    found = list(distinct_contents(records, table_bytes=5000))
    assert len(found) == 700 and sum(r[3] for r in found) == 3000
    last = {t: i for i, t in enumerate(texts)}
    assert all(best == (last[content],) for content, _, best, _ in found)


def _components(texts, n, percent):
    sets = []
    for t in texts:
        w = spaced_words(t)
        sets.append({tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set())
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(spark, n, percent):
    rnd = random.Random(n)
    texts = [None, "", "one", "One", "one two", "one  two", "two one"]
    for size in (8, 12, 30, 80, 300):
        base = invented(size, size)
        for copy in range(14):  # chains and groups around the threshold
            words = list(base)
            for _ in range(rnd.randint(0, max(1, size // 40))):
                words[rnd.randrange(size)] = f"new{copy}"
            texts.append(" ".join(words[rnd.randint(0, size // 30) :]))
    found = near_duplicates(documents(spark, texts), n, percent).select("doc_id", "n_shingles", "component_id")
    assert sorted(map(tuple, found.collect())) == _components(texts, n, percent)


def test_sets_with_several_common_leads_meet_once(spark):
    joined = {10: 1, 11: 2}  # sets in the component of a lead
    beside = [(lead, key, joined.get(key, key), joined.get(key) == lead) for lead in (1, 2, 3) for key in range(10, 16)]
    held = spark.range(10, 16).selectExpr("id as key", "100L as size", *(f"0L as {s}" for s in ngram_join.SKETCH))
    pairs = ngram_join._across(spark.createDataFrame(beside, "lead bigint, key bigint, label bigint, joined boolean"), held, 80)
    assert sorted(map(tuple, pairs.collect())) == [(a, b) for a in range(10, 16) for b in range(a + 1, 16)]


def test_empty_tables(spark):
    assert exact_groups(documents(spark, TEXTS).limit(0)).count() == 0
    assert near_duplicates(documents(spark, TEXTS).limit(0)).count() == 0
