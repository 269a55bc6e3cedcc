"""Short benchmark texts, unclosed tags, odd headers and empty tables.  All texts are made up for the tests."""

from __future__ import annotations

import time

import pytest

from dayledger.llm import decontamination, quality, web_derivatives


def test_a_short_benchmark_text_is_found_as_a_whole_document(spark):
    item = "Which river runs past Lyon?"
    docs = spark.createDataFrame(
        [(1, item.upper()), (2, item + " The Rhone does, and so on for some more words here."), (3, "Which"), (4, ""), (5, None)],
        "doc_id long, text string",
    )
    benchmark = spark.createDataFrame([(7, item), (8, ""), (9, None)], "item_id long, text string")
    found = decontamination.contaminated(docs, benchmark).where("contaminated").select("doc_id", "passages").collect()
    assert [(row.doc_id, [tuple(p) for p in row.passages]) for row in found] == [(1, [(7, 0, 5)])]


@pytest.mark.parametrize("part", ["<!-- ", "<title>", "<title ", "<a ", "<a href='", '<a "" ', "<p ", "<script>", "</script ", "<b '\""])
def test_a_page_of_unclosed_tags_is_read_once(part):
    page = (part * (1 << 20))[: 1 << 20]
    record = web_derivatives.write_record({"WARC-Type": "response"}, b"HTTP/1.1 200 OK\r\n\r\n" + page.encode())
    start = time.process_time()
    assert len(web_derivatives.derived(record)) == 2
    assert time.process_time() - start < 5


def test_header_names_in_any_case_and_a_missing_id():
    block = "HTTP/1.1 200 OK\r\ncontent-type: text/html; charset=latin-1\r\n\r\n<p>café</p>".encode("latin-1")
    record = web_derivatives.write_record({"warc-type": "response", "warc-target-uri": "http://x.com/"}, block)
    about, text = web_derivatives.derived(record)
    assert text["block"] == "café" and text["target_uri"] == "http://x.com/"
    assert about["refers_to"] == text["refers_to"] and about["refers_to"].startswith("<urn:uuid:")


def test_no_documents_have_no_quality(spark):
    assert quality.judged(spark.createDataFrame([], "doc_id long, text string")).collect() == []
