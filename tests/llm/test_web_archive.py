import hashlib

from starmart.llm import web_archive


def test_pages_come_back_through_the_index(spark, scratch, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", 3)
    rows = [(i, f"https://h{i % 4}.example.org/{i % 7}#x", "é" * 60 if i % 5 == 0 else f"<p>{i}</p>") for i in range(40)]
    rows += [(50, None, None), (51, "no url", ""), (52, "http://a\r\nb/", "short"), (53, "http://a\r\nb/", "short")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    index = web_archive.build_index(web_archive.write_archives(pages, scratch), scratch)
    assert len(index.blocks) > 10 and index.first == sorted(index.first)
    got = {r.page_id: r for r in web_archive.read_captures(pages.select("url", "page_id"), index).collect()}
    for page_id, _, html in rows:
        payload, row = (html or "").encode(), got[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        revisit = len(payload) >= 100 and page_id != 0
        assert (row.record_type, row.refers_to) == (("revisit", 0) if revisit else ("response", None))
    some = web_archive.read_captures(pages.where("page_id = 7").select("url", "page_id"), index).collect()
    assert [r.page_id for r in some] == [7]


def test_empty_table(spark, scratch):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    index = web_archive.build_index(web_archive.write_archives(pages, scratch), scratch)
    assert web_archive.read_captures(pages.select("url", "page_id"), index).count() == 0
