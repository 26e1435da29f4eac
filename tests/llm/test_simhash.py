import random

import pytest
import xxhash

from starmart.llm import simhash
from tests.llm.conftest import prose
from tests.llm.test_duplicates import lower


def brute_fingerprint(text, width=3):
    words = [w for w in lower(text).replace("\n", " ").replace("\t", " ").split(" ") if w]
    grams = [" ".join(words[k:k + width]) for k in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(values, radius):
    """Smallest index reachable from each value."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


def test_documents_match_brute_force(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        rows = sorted({(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
                       if r.doc_id is not None}, key=lambda r: r[0])
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        values = [brute_fingerprint(t) for _, t in rows]
        want = sorted((i, f"{v:016x}", rows[g][0]) for (i, _), v, g in zip(rows, values, brute_groups(values, 2), strict=True))
        assert sorted(map(tuple, simhash.fingerprint_groups(docs).collect())) == want


@pytest.mark.parametrize("tile_part", [simhash.TILE_PART, 3])
def test_no_close_pair_is_missed(spark, tile_part):
    r, values = random.Random(1), []
    for centre in (0, (1 << 64) - 1, *(r.getrandbits(64) for _ in range(6))):
        for _ in range(60):
            values.append(centre)
            for _ in range(r.randrange(6)):
                values[-1] ^= 1 << r.randrange(64)
    values = sorted({v - (v >> 63 << 64) for v in values})
    links = simhash.close_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 2, tile_part).collect()
    at, group = {v: i for i, v in enumerate(values)}, list(range(len(values)))
    for a, b in links:
        old, new = max(group[at[a]], group[at[b]]), min(group[at[a]], group[at[b]])
        group = [new if g == old else g for g in group]
    assert group == brute_groups([v % (1 << 64) for v in values], 2)


def test_odd_rows(odd_docs, no_docs):
    got = sorted(((r.doc_id or 0, r.component_id) for r in simhash.fingerprint_groups(odd_docs).collect()))
    assert got[:4] == [(0, None), (1, 1), (2, 1), (3, 1)]
    assert got.count((12, 12)) == 2 and (8, 6) in got and (5, 4) in got
    assert simhash.fingerprint_groups(no_docs).count() == 0


def test_long_texts_are_counted_in_steps(monkeypatch):
    import pyarrow as pa
    texts = pa.array([prose(1, 500), None, prose(2, 90), "one"])
    whole = simhash.fingerprints(texts)
    monkeypatch.setattr(simhash, "_VOTES", 37)
    assert (simhash.fingerprints(texts) == whole).all()
