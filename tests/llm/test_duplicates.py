import random

import pyarrow as pa
import pytest

from starmart.llm import exact_dedup, ngram_join, passages
from starmart.llm.components import connected_components
from tests.llm.conftest import prose


def lower(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def brute_components(rows, width=5):
    def grams(text):
        words = lower(text).split()
        return frozenset(tuple(words[k:k + width]) for k in range(max(1, len(words) - width + 1))) if words else frozenset()

    sets, parent = {i: grams(t) for i, t in rows}, {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("options", [{}, {"frequent": 3, "block_sets": 15}])
def test_near_duplicates_match_brute_force(spark, options):
    r, rows = random.Random(3), []
    bases = [prose(i, n).split() for i, n in enumerate([3, 8, 30, 60, 150] * 2)]
    for i in range(300):
        words = list(r.choice(bases))
        for _ in range(r.randrange(7)):
            words[r.randrange(len(words))] = f"w{r.randrange(50)}"
        rows.append((i * 3 + 1, " ".join(words)))
    rows += [(5000, None), (5001, ""), (5002, "One"), (5003, "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, **options).collect()}
    assert got == brute_components(rows)


def test_parts_of_a_frequent_ngram_stay_linked(spark):
    # Groups of two ranges of size share three frequent n-grams; others hold only one of them and drop out.
    sizes = [(g, 30 + g % 9, [1, 2, 3]) for g in range(200)] + [(1000 + g, 55 + g % 9, [1, 2, 3]) for g in range(60)]
    sizes += [(-1 - g, 34, [1]) for g in range(50)]
    rows = [(n, g, [], [(token, 16) for token in often]) for g, n, often in sizes]
    prefixes = spark.createDataFrame(rows, "n_ngrams long, group_id long, prefix array<long>, often array<struct<token:long,parts:long>>")
    found = {r.node: r.component for r in connected_components(ngram_join.linked_groups(prefixes)).collect()}
    assert found == {g: 0 if g < 1000 else 1000 for g, _, often in sizes if len(often) == 3}


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = sorted((r.doc_id or 0, r.component_id) for r in ngram_join.near_duplicates(odd_docs).collect())
    assert got == [(0, None), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 6), (7, 6), (8, 6), (9, 9), (10, 9), (11, 11),
                   (12, 12), (12, 12), (13, 13)]
    kept = ngram_join.one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert ngram_join.near_duplicates(no_docs).count() == 0


def test_exact_copies(odd_docs, no_docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(odd_docs, keep="largest").collect()}
    assert got[1] == got[1][:1] + (2, False) and got[1][0] == 2 and got[2] == (2, 2, True)
    assert got[4] == (5, 2, False) and got[6] == (8, 2, False) and got[8][2]
    assert got[12] == (12, 2, True) and got[13] == (13, 1, True)
    assert exact_dedup.copy_groups(no_docs).count() == 0


def test_repeated_passage_is_cut_where_it_stands_later(spark, odd_docs, no_docs):
    passage = prose(99, 60)
    docs = spark.createDataFrame([(1, prose(10, 80) + " " + passage), (2, "é" + prose(11, 33) + " " + passage + prose(12, 50)),
                                  (3, prose(13, 200))], "doc_id long, text string")
    got = {r.doc_id: r for r in passages.without_repeats(docs).collect()}
    assert (got[1].shared, got[1].repeated_bytes) == (True, 0) and (got[3].shared, got[3].repeated_bytes) == (False, 0)
    assert got[2].repeated_bytes > 150 and passage not in got[2].text and got[2].text.startswith("é")
    assert passages.without_repeats(odd_docs).count() == odd_docs.count()
    assert passages.without_repeats(no_docs).count() == 0


def test_every_repeated_passage_is_found_whole(spark):
    rows, passage = [], {}
    for i in range(300):
        passage[i] = prose(1000 + i, 51)
        rows += [(i, f"{prose(2000 + i, 40)} <{passage[i]}> {prose(3000 + i, 40)}"),
                 (i + 1000, f"{prose(4000 + i, 40)} [{passage[i]}] {prose(5000 + i, 40)}")]
    # Single words and short phrases of the passages also stand in earlier documents.
    rows += [(-1 - i, prose(6000 + i, 300)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got, texts = {r.doc_id: r for r in passages.without_repeats(docs).collect()}, dict(rows)
    for i in range(300):
        assert (got[i].text, got[i].repeated_bytes) == (texts[i], 0)
        assert (got[i + 1000].text, got[i + 1000].shared) == (texts[i + 1000].replace(passage[i], ""), True)


def test_text_that_repeats_itself_closely_is_one_passage(spark):
    docs = spark.createDataFrame([(1, "a" + "-" * 5000 + "b"), (2, "c" + "-" * 3000 + "d"), (3, "short")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r.shared) for r in passages.without_repeats(docs).collect()}
    assert got == {1: ("a" + "-" * 5000 + "b", True), 2: ("cd", True), 3: ("short", False)}


def test_first_holder_is_flagged_among_many_earlier_documents(spark):
    rows = [(-1 - i, prose(6000 + i, 300)) for i in range(200)]  # hold the same words and short phrases
    for i in range(300):
        passage = prose(1000 + i, 51)
        rows += [(i, f"{prose(2000 + i, 40)} <{passage}> {prose(3000 + i, 40)}"), (i + 1000, f"[{passage}]")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = {r.doc_id: r.shared for r in passages.without_repeats(docs).collect()}
    assert got == {i: i >= 0 for i, _ in rows}


def test_deduplication_leaves_one_row_for_each_text(spark, odd_docs, no_docs):
    # Rows that repeat, an id with two texts, rows without an id, and a column named like the operators' own.
    a, b, near = prose(1, 80), prose(2, 80), prose(1, 80) + " end"
    rows = [(1, a), (1, a), (1, b), (2, a.upper()), (2, a), (3, near), (None, b), (None, b), (4, None), (4, None), (5, "")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, row_key int").repartition(3)
    once = exact_dedup.without_copies(docs)
    assert once.columns == docs.columns
    left = sorted(((r.doc_id, lower(r.text)) for r in once.collect()), key=repr)
    assert left == sorted([(2, lower(a)), (1, lower(b)), (3, lower(near)), (5, "")], key=repr)
    repeated = spark.createDataFrame([(7, a, 1), (7, a, 1), (8, near, 1), (9, b, 1), (9, b, 1)], docs.schema)
    assert sorted(r.doc_id for r in ngram_join.one_of_each(repeated).collect()) == [7, 9]
    assert exact_dedup.without_copies(no_docs).count() == ngram_join.one_of_each(no_docs).count() == 0


def test_chunks_do_not_depend_on_neighbouring_texts():
    texts = [prose(1, 300), "", None, "x" * 3000, prose(2, 20), "é" * 400, prose(3, 40), "a", prose(1, 300)[7:]]

    def chunked(some):
        raw, bounds, edges, text = passages.cut_texts(pa.array(some, pa.string()))
        assert raw == "".join(t or "" for t in some).encode()
        return [[raw[a:b] for a, b, row in zip(edges[:-1], edges[1:], text) if row == i] for i in range(len(some))]

    together = chunked(texts)
    assert together == [chunked([t])[0] for t in texts]
    assert len(together[0]) > 20 and len(set(together[3])) < 5
    assert together[0][3:] == together[8][-len(together[0][3:]):]  # a shift moves the first chunks only


def test_passage_is_found_though_earlier_documents_hold_parts_of_it(spark):
    rows = []
    for i in range(40):
        passage = prose(1000 + i, 60)
        words = passage.split()
        for part in range(3):  # each third of it stands in an earlier document of its own
            rows.append((i * 10 + part, f"{prose(7000 + i * 3 + part, 60)} {' '.join(words[part * 20:part * 20 + 20])} {prose(8000 + i, 9)}"))
        rows += [(1000 + i, f"{prose(2000 + i, 40)} <{passage}>"), (2000 + i, f"{prose(4000 + i, 40)} [{passage}]")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got, texts = {r.doc_id: r for r in passages.without_repeats(docs).collect()}, dict(rows)
    for i in range(40):
        assert got[2000 + i].shared and got[2000 + i].repeated_bytes > 150
        assert texts[2000 + i].split("[")[0] in got[2000 + i].text
