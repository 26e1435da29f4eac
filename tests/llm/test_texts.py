import hashlib
import os
import random
import re

import pytest
import tiktoken

from starmart.llm import decontaminate, language, licenses, quality, sanitize, tokenize
from tests.llm.conftest import odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_token_ids_equal_tiktoken_and_decode_to_the_text(odd_docs, no_docs):
    tokens = tokenize.vocabulary()
    own = tiktoken.Encoding("own", pat_str=tokenize.SPLIT_PATTERN, special_tokens={},
                            mergeable_ranks={t: i for i, t in enumerate(tokens)})
    for row in tokenize.decode(tokenize.encode(odd_docs, tokens), tokens).collect():
        assert row.token_ids == own.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert tokenize.with_token_ids(no_docs).count() == 0


def test_token_ids_are_checked_in_the_pass_that_makes_them(odd_docs):
    tokens = tokenize.vocabulary()
    docs = tokenize.with_token_ids(odd_docs)
    assert docs.columns == [*odd_docs.columns, "token_ids", "n_tokens"]
    assert docs._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    for row in docs.collect():
        assert b"".join(tokens[i] for i in row.token_ids) == (row.text or "").encode()
        assert row.n_tokens == len(row.token_ids)


def test_encoder_forgets_long_pieces():
    encoder = tokenize._Encoder(tokenize.vocabulary(), tokenize.SPLIT_PATTERN)
    sentence = "数据处理" * 50
    first = encoder.encode([f"some words {sentence}"])
    assert sum(map(len, encoder.known)) < 50
    assert encoder.encode([f"some words {sentence}"]) == first


def test_benchmark_matches_equal_brute_force(spark, odd_docs, no_docs):
    r = random.Random(1)
    rows = [(i, prose(i, 60).split()) for i in range(30)]
    items = [("a", prose(3, 60).split()[5:40]), ("b", prose(4, 60).split()[:10]), ("c", ["one", "two"]), ("d", []),
             ("e", prose(500, 30).split()), ("a2", prose(3, 60).split()[5:40])]
    rows += [(100, ["x"] + items[2][1] + ["y"]), (101, prose(3, 60).split()[:14]), (102, items[1][1][:9])]
    r.shuffle(rows)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in rows], "doc_id long, text string")
    bench = spark.createDataFrame([(i, " ".join(w)) for i, w in items] + [("n", None)], "item_id string, text string")
    expected = {}
    for i, words in rows:
        hit, found = set(), set()
        for item, wanted in items:
            n = min(10, len(wanted))
            for a in range(len(words) - n + 1):
                if n and any(words[a:a + n] == wanted[b:b + n] for b in range(len(wanted) - n + 1)):
                    hit |= set(range(a, a + n))
                    found.add(item)
        expected[i] = (len(words), len(hit), found)
    for most_words in (2_000_000, 20):  # in one block, and in several
        got = decontaminate.with_matches(docs, bench, ["doc_id"], most_words=most_words) \
            .withColumn("hit", decontaminate.words_hit())
        assert {r.doc_id: (r.n_words, r.hit, {m.item_id for m in r.matches}) for r in got.collect()} == expected
    kept = decontaminate.clean_documents(odd_docs, bench)
    assert kept.columns == odd_docs.columns
    assert kept.count() == odd_docs.count() - 2  # two of them start like items a and b
    assert decontaminate.clean_documents(no_docs, bench).count() == 0
    assert decontaminate.clean_documents(docs, bench.limit(0)).count() == len(rows)


def test_quality_tells_prose_from_junk_on_held_out_texts(spark, odd_docs):
    good = [prose(i, 150) for i in range(120)]
    bad = [" | ".join(prose(i, 150).upper().split()) + "!!" for i in range(500, 620)]
    model = quality.fit(good[:80], bad[:80])
    score = model.scorer()
    assert (score([t.encode() for t in good[80:]]) > 0.5).mean() > 0.9
    assert (score([t.encode() for t in bad[80:]]) < 0.5).mean() > 0.9
    scores = [r.score for r in quality.with_score(odd_docs, model, ["doc_id"]).collect()]
    assert len(scores) == len(odd_texts()) and all(0 <= s <= 1 for s in scores)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    kept = quality.good_documents(odd_docs, labels)
    assert kept.count() == odd_docs.count() and kept.columns == odd_docs.columns


def test_quality_of_labelled_documents(spark, mid_dir):
    scored = quality.document_quality(spark, mid_dir).where("held_out").toPandas()
    labels = spark.read.parquet(os.path.join(mid_dir, "labels.parquet")).toPandas()
    both = scored.merge(labels, on="doc_id")
    assert ((both.predicted == both.quality).mean()) > 0.95


def test_personal_data_and_revealing_words(spark, odd_docs):
    # Made-up addresses and numbers.
    text = "mail a.b@example.com or x@y; 10.0.0.255 not 1.2.3.999, 4111 1111 1111 1111, +1 (234) 555-0100."
    found = [(kind, text[a:b]) for kind, a, b in sanitize.personal_data(text)]
    assert found == [("email", "a.b@example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (234) 555-0100")]
    assert sanitize.personal_data("9" * 50_000 + "@" * 50_000 + "a" * 50_000) == []
    rows = [(i, prose(i, 30) + " the zyxwv joe@example.com and " + prose(i + 50, 30)) for i in range(3)]
    rows += [(i, "the and " + prose(i, 60)) for i in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in sanitize.disclosures(docs).collect()}
    words = {rows[0][1][w.start:w.end]: w.action for w in got[0].words}
    assert words["zyxwv"] == "remove" and "the" not in words and got[10].words == []
    clean = sanitize.sanitized(rows[0][1], got[0].found, got[0].words)
    assert "joe@" not in clean and "zyxwv" not in clean and "[email]" in clean
    assert sanitize.disclosures(odd_docs).count() == odd_docs.count()


def test_revealing_word_is_marked_wherever_it_stands(spark):
    # Made-up name and address.
    rows = [(i, f"Zyxwv {prose(i, 30)} Zyxwv joe@example.com {prose(i + 50, 30)} zyxwv") for i in range(3)]
    rows += [(i, prose(i, 60)) for i in range(10, 60)] + [(70, "Zyxwv alone")]
    got = {r.doc_id: r for r in sanitize.disclosures(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i in range(3):
        assert "zyxwv" not in sanitize.sanitized(rows[i][1], got[i].found, got[i].words).lower()
    assert got[70].words == []


def test_sanitised_documents_keep_all_else(spark, odd_docs, no_docs):
    # Made-up name and address.  The columns ``row`` and ``words`` clash with the operator's own.
    rows = [(i, f"Zyxwv {prose(i, 30)} joe@example.com zyxwv {prose(i + 50, 30)}", i, "w") for i in range(3)]
    rows += [(i // 2, prose(i // 2, 60), 7, "w") for i in range(20, 120)] + [(None, None, 1, None), (70, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, words string").repartition(4)
    got = sanitize.sanitized_documents(docs)
    assert got.columns == ["doc_id", "text", "row", "found", "words"]
    expected = [(i, t and t.replace("joe@example.com", "[email]").replace("Zyxwv", "[word]").replace("zyxwv", "[word]"), r)
                for i, t, r, _ in rows]
    assert sorted(((r.doc_id, r.text, r.row) for r in got.collect()), key=repr) == sorted(expected, key=repr)
    clean = sanitize.sanitized_documents(odd_docs).select(*odd_docs.columns)
    assert clean.exceptAll(odd_docs).count() == 0 and clean.count() == odd_docs.count()
    assert sanitize.sanitized_documents(no_docs).count() == 0


@pytest.mark.parametrize("name", ["small_dir", "odd_dir"])
def test_personal_data_of_documents_matches_plain_search(spark, request, name):
    folder = request.getfixturevalue(name)

    def spans(text):
        found = [("email", m) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", m) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(part) <= 255 for part in m[0].split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = [int(c) for c in m[0] if c.isdigit()][::-1]
            if 16 <= len(digits) <= 19 and sum(d if k % 2 == 0 else sum(divmod(2 * d, 10)) for k, d in enumerate(digits)) % 10 == 0:
                found.append(("card", m))
        found += [("phone", m) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
        return [(kind, *m.span()) for kind, m in found]

    expected = []
    for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect():
        found = spans(row.text or "")
        kinds = [kind for kind, _, _ in found]
        digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in found).encode()).hexdigest()
        expected.append((row.doc_id, *(kinds.count(k) for k in ("email", "ip", "card", "phone")), digest))
    got = sanitize.personal_data_spans(spark, folder)
    columns = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"]
    assert sorted(map(tuple, got.select(*columns).collect()), key=repr) == sorted(expected, key=repr)


def test_licence_notices(spark, odd_docs):
    mit = licenses.NOTICES[1][1]
    rows = [(1, f"{prose(1, 30)} {mit} {prose(2, 30)}"), (2, mit.replace("free of charge", "free of any charge")),
            (3, "licensed under the GNU General"), (4, "This work is licensed under the GNU General Public License, version 3.")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.label) for r in licenses.notice_spans(docs).collect()} == {(1, "mit"), (2, "mit"), (4, "gpl-3")}
    first = {r.doc_id: (r.first_word, r.last_word) for r in licenses.notice_spans(docs).collect()}
    assert first[1] == (30, 30 + len(WORD.findall(mit)) - 1)
    assert licenses.notice_spans(odd_docs).count() == 0


def test_licences_are_known_by_name_and_version(spark):
    named = [("Licensed under the GNU General Public License, version 3", "gpl-3"), ("Licensed under the Apache License 2.0", "apache-2"),
             ("Licensed under CC BY 4.0", "cc-by"), ("CC BY-NC 4.0", "cc-by-nc"), ("under GPLv2 or so", "gpl-2"),
             ("GNU General Public License", "gpl"), ("the public license, version 3", None),
             ("GNU Lesser General Public License, version 3", "lgpl-3"), ("the LGPL v2.1", "lgpl-2.1"),
             ("GNU Lesser General Public License", "lgpl"), ("GNU Affero General Public License version 3", "agpl-3")]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(named)], "doc_id long, text string")
    got = {(r.doc_id, r.label) for r in licenses.notice_spans(docs).collect()}
    assert got == {(i, label) for i, (_, label) in enumerate(named) if label}


def test_page_language_fuses_text_markup_and_host(spark):
    model = language.fit_letters({"aa": ["abab baba aabb " * 50], "bb": ["cdcd dcdc ccdd " * 50]})
    rows = [(i, "http://one.example.org/x", f"<html lang='aa'><p>{'abab baba ' * 20}</p>") for i in range(12)]
    rows += [(20, "http://two.example.net/", f"<html lang='bb'>{'cdcd ccdd ' * 20}"), (21, "http://one.example.org/y", None),
             (22, None, "cdcd dcdc ccdd " * 20), (23, "http://two.example.net/", f"<html lang='aa'>{'cdcd ccdd ' * 20}")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.lang, r.probability) for r in language.page_languages(pages, model).collect()}
    assert len(got) == len(rows) and got[0][0] == "aa" and got[20][0] == got[22][0] == got[23][0] == "bb"
    assert got[21][0] == "aa" and 0.5 < got[21][1] < 1  # no text: its host decides
    assert language.page_languages(pages.limit(0), model).count() == 0


def test_items_without_an_id_are_looked_up(spark):
    passage = prose(70, 30)
    docs = spark.createDataFrame([(1, f"{prose(71, 20)} {passage}"), (2, prose(72, 50))], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage)], "item_id string, text string")
    assert [r.doc_id for r in decontaminate.clean_documents(docs, items).collect()] == [2]


def test_markup_and_host_decide_where_no_text_has_a_known_language(spark):
    none = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert language.fit_on_documents(none) is None
    rows = [(i, "http://one.example.org/x", "<html lang='aa'>text") for i in range(5)]
    rows += [(5, "http://one.example.org/y", None), (6, "http://two.example.net/", "<html lang='bb'>text")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language.page_languages(pages, language.without_letters(pages)).collect()}
    assert got == dict.fromkeys(range(6), "aa") | {6: "bb"}
    bare = pages.where("html is null")
    assert [r.lang for r in language.page_languages(bare, language.without_letters(bare)).collect()] == ["und"]


def test_sample_holds_so_many_texts_of_each_language(spark):
    rows = [(i, "abab" if i % 3 else "cdcd", "aa" if i % 3 else "bb") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    few, all_texts = language.fit_on_documents(docs, 2), language.fit_letters({"aa": ["abab"] * 2, "bb": ["cdcd"] * 2})
    assert few.languages == ["aa", "bb"] and (few.log_share == all_texts.log_share).all()
