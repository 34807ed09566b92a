"""Single texts and pages, made up for the test, that once stopped or slowed a whole job."""

import random
import time

import pytest

from folio.llm.main_text import main_text
from folio.llm.personal_data import personal_data
from folio.llm.quality_classifier import VIEWS, trained
from folio.llm.repeated_passages import without_repeats

LONG = "This is a sentence that says something about the matter at hand, and says it at some length. " * 3
LONG = LONG.strip()


@pytest.mark.parametrize("html, text", [
    (f"<![foo[x]]><article><p>{LONG}</article>", LONG),
    (f"<p>{LONG}<![ x", LONG),
    (f"<form><div><article><h1>T</h1><p>{LONG}</article></div></form>", f"T\n\n{LONG}"),
    (f"<body><form><h1>T</h1><p>{LONG}<p>{LONG}</form>", f"T\n\n{LONG}\n\n{LONG}"),
    (f"<div class=ad>Buy<article><p>{LONG}</article></body>", LONG),
    (f"<article><h2 id=notice-period>N</h2><p>{LONG}<section id=related-work><p>{LONG}</section><p class=share-price>Up.</article>",
     f"N\n\n{LONG}\n\n{LONG}\n\nUp."),
    (f"<article><p>{LONG}<div class=related-posts><a href=x>one</a> <a href=y>two</a></div><div class=comment-list><p>{LONG}</div></article>", LONG),
    (f"<article><p>{LONG}<p>{LONG}<ul><li><a href=x>one</a><li><a href=x>two</a><li><a href=x>three</a></ul></article>", f"{LONG}\n\n{LONG}\n\none"),
])
def test_article_text_stays(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("junk", [
    "<b>" * 50_000 + "</i>" * 50_000, "<a " * 50_000, "<!--" * 50_000, "<![" * 50_000 + ">", '<a href="' * 50_000 + ">",
])
def test_broken_markup_is_read_once(junk):
    started = time.perf_counter()
    assert main_text("<p>hello there</p>" + junk) == "hello there"
    assert time.perf_counter() - started < 5


def test_a_megabyte_of_numbers_is_read_within_seconds(spark):
    docs = spark.createDataFrame([(1, "12 34  " * 150_000 + "4111 1111 1111 1111")], "doc_id long, text string")
    started = time.perf_counter()
    spans = personal_data(docs).first().spans
    assert [(s.kind, s.start, s.end) for s in spans] == [("card", 1_050_000, 1_050_019)]
    assert time.perf_counter() - started < 60


def test_a_text_of_forty_thousand_addresses_is_read_within_a_minute(spark):
    # Addresses made up for the test.
    text = "".join(f"é write to u{i}@example.org now\n" for i in range(40_000))
    started = time.perf_counter()
    row = personal_data(spark.createDataFrame([(1, text), (2, "none here")], "doc_id long, text string")).where("doc_id = 1").first()
    assert time.perf_counter() - started < 60
    emails = [s for s in row.spans if s.kind == "email"]
    assert len(emails) == 40_000 and all(text[s.start : s.end].endswith("@example.org") for s in emails[::997])
    assert "@" not in row.text and row.text.count("<email>") == 40_000 and row.text.startswith("é ")


def test_two_copies_of_a_long_log_are_read_within_seconds(spark):
    rng = random.Random(1)
    log = "".join(f"{i} request {rng.random()} took {rng.random()} seconds in all.\n" for i in range(30_000))
    docs = spark.createDataFrame([(1, log), (2, log + "The end of it.")], "doc_id long, text string")
    started = time.perf_counter()
    kept = {r.doc_id: r.text for r in without_repeats(docs).collect()}
    assert time.perf_counter() - started < 60
    assert kept == {1: log, 2: "The end of it."}


def test_dictionaries_learn_from_all_examples():
    rng = random.Random(2)
    word = lambda: "".join(rng.choices("abcdefghij", k=8))
    phrases = [" ".join(word() for _ in range(12)) for _ in range(2)]
    texts = [" ".join(word() for _ in range(30)) + phrases[i >= 1000] + " ".join(word() for _ in range(200)) for i in range(2000)]
    made = trained(VIEWS[0], texts)
    assert len(made) <= VIEWS[0].dictionary and all(any(p[i : i + 40].encode() in made for i in range(60)) for p in phrases)
    assert trained(VIEWS[0], texts[:3]) == "\n".join(texts[:3]).encode()
