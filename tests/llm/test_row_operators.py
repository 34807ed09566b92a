"""Operators that judge each text by itself, against plain-Python readings of their definitions."""

import random
import re
from collections import Counter

import pytest

from folio.llm.main_text import extracted_pages, main_text
from folio.llm.quality_classifier import fit_classifier, quality_scores
from folio.llm.quality_rules import RULES, judged, measured, order_rules, quality_rules
from folio.llm.secret_scans import find_secrets, secret_scan
from folio.llm.spans import redacted
from tests.llm.conftest import ODD_TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_rule_counts_equal_a_plain_reading(spark):
    rng = random.Random(4)
    made = ["".join(rng.choices(["a ", "b ", "c ", "a b c d e ", "é\n", "#|", "\t", "\x0b", " ", "a\n"], k=rng.randint(0, 40))) for _ in range(300)]
    texts = ODD_TEXTS + made
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    got = {r.doc_id: tuple(r[n] for n in names) for r in measured(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_long_words_are_normal_only_where_words_are_not_spaced(spark):
    thai = ["ภาษาไทยเขียนติดกัน", "โดยไม่เว้นวรรคระหว่างคำ", "ผู้อ่านแยกคำเองได้", "ช่องว่างใช้จบประโยค"]
    chinese = ["中文的句子里没有空格，", "读者自己就能分开词语，", "标点符号只用来断开句子。", "所以每一段看起来都很长，"]
    letters = ["abcdefghijklmnopqrst", "uvwxyzabcdefghijklmn", "opqrstuvwxyzabcdefgh"]  # made-up junk
    texts = [" ".join(f"{part * 2}{part[k]}" for k in range(4) for part in parts) for parts in (thai, chinese, letters)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.rejected_by for r in judged(measured(docs), RULES).collect()}
    assert got == {0: None, 1: None, 2: "odd_word_length"}


def test_rule_order_changes_no_verdict(odd_docs):
    docs = measured(odd_docs.select("doc_id", "text"))
    ordered = order_rules(odd_docs.select("doc_id", "text"), sample_rows=10)
    assert sorted(r.name for r in ordered) == sorted(r.name for r in RULES)
    kept = [sorted((r.doc_id, r.kept) for r in judged(docs, rules).collect()) for rules in (ordered, ordered[::-1])]
    assert kept[0] == kept[1]
    assert {i for i, good in kept[0] if good} == {5, 6}


def test_rules_on_an_empty_table(no_docs):
    assert quality_rules(no_docs).collect() == []


def test_classifier_tells_unseen_texts_apart(spark, no_docs):
    rng = random.Random(5)
    syllables = "ka lo mi ne ru ta so ve".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    good = lambda: " ".join(word() for _ in range(rng.randint(40, 200))).capitalize() + "."
    bad = lambda: " ".join(word().upper() + "!!" for _ in range(rng.randint(40, 200)))
    rows = [(i, (good if i % 2 else bad)()) for i in range(240)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "  ")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(160)] + [(161, None)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_classifier(docs, labels)).collect()}
    assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(160, 240)) >= 76
    assert scores[900] == scores[901] == 0
    untrained = fit_classifier(docs, labels.where("false"))
    assert {r.score for r in quality_scores(docs.where("doc_id < 5"), untrained).collect()} == {0.5}
    assert quality_scores(no_docs, untrained).collect() == []


# Credentials made up for the test.
ASSIGNED = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
BASE = (("assign", ASSIGNED, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))


def test_one_pass_finds_what_separate_searches_find():
    parts = ["password", "Token", "api_key", " ", "=", ":", '"', "AKIA", "abcdef0123", "ABCDEF12345678", "é", "x", "-", "token= abc", "\n"]
    rng = random.Random(6)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        expected = sorted(
            (m.start(), k, m.end()) for k, (_, rule, group, least) in enumerate(BASE)
            for m in rule.finditer(text) if len(m[group]) >= least
        )
        assert [s for s in find_secrets(text) if s[0] in ("assign", "access", "hex")] == [(BASE[k][0], a, b) for a, k, b in expected]


def test_secret_rules_beyond_the_basic_ones_and_redaction(spark, odd_docs, no_docs):
    text = "é -----BEGIN RSA PRIVATE KEY----- and ghp_" + "a1B2" * 9 + " end"
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = secret_scan(docs).first().spans
    assert [s.kind for s in found] == ["private_key", "code_host"]
    marked = docs.join(secret_scan(docs), "doc_id")
    assert marked.select(redacted(marked.text, marked.spans)).first()[0] == "é <private_key> and <code_host> end"
    assert all(r.spans == [] for r in secret_scan(odd_docs).collect()) and secret_scan(no_docs).collect() == []


# Key files made up for the test; their lines are random.
KEY_LINES = ["".join(random.Random(n).choices("ABCDEFGHabcdefgh01234567+/", k=64)) for n in range(4)] + ["q83vEjRWeJA="]
BEGIN, END = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"


@pytest.mark.parametrize("key", [
    "\n".join([BEGIN, *KEY_LINES, END]), "\r\n".join([BEGIN, *KEY_LINES, END]), " ".join([BEGIN, *KEY_LINES, END]),
    "\\n".join([BEGIN, *KEY_LINES, END]), "\n    ".join([BEGIN, *KEY_LINES, END]), "\n# ".join([BEGIN, *KEY_LINES, END]),
    "\n".join([BEGIN, "Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", "", *KEY_LINES, END]),
    "\n".join([BEGIN, *KEY_LINES]), " ".join([BEGIN, *KEY_LINES]), "\\n".join([BEGIN, *KEY_LINES]), "\n".join([BEGIN, *KEY_LINES[:2]]), BEGIN,
])
def test_a_key_file_is_found_whole(key):
    for before, after in (("", ""), ("é ", "\nRegards, and more text"), ("x ", " and then some words")):
        spans = [s for s in find_secrets(before + key + after) if s[0] == "private_key"]
        assert spans == [("private_key", len(before), len(before) + len(key))]


def test_code_between_the_lines_of_a_key_file_stays():
    code = f"if line == '{BEGIN}': start(line); elif line == '{END}': stop()"
    assert [code[a:b] for _, a, b in find_secrets(code)] == [BEGIN]


@pytest.mark.parametrize("page, expected", [
    (None, ""), ("", ""), ("<nav><a>Home</a></nav>", ""),
    ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two  three.<p>Four</article><footer>(c)</footer>", "A & B\n\nOne two three.\n\nFour"),
    ("<main><p>Text of some length here.</p><div class='comments'><p>I disagree!</p></div><script>var p='<p>';</script></main>", "Text of some length here."),
    ("<div id=menu><a>x</a></div><div><p>A long paragraph without any article element.</p><p>And more.</p></div>", "A long paragraph without any article element.\n\nAnd more."),
])
def test_main_text(page, expected):
    assert main_text(page) == expected


def test_every_part_of_an_article_is_kept():
    lines = [c * n for c, n in zip("abcdefg", (40, 800, 600, 900, 40, 30, 20))]
    links = "<ul><li><a>Home</a><li><a>News</a></ul>"
    text = "".join(f"<p>{line}</p>" for line in lines)
    assert main_text(f"<body class='has-sidebar'>{links}{text}{links}</body>") == "\n\n".join(lines)
    several = "".join(f"<article class='share'><p>{line}</p></article>" for line in lines)
    assert main_text(f"{links}{several}<article>{links}</article>") == "\n\n".join(lines)


def test_page_table(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>é</p>")], "page_id long, url string, html string")
    assert sorted(map(tuple, extracted_pages(pages).collect())) == [(1, None, "", 0), (2, "u", "é", 1)]
    assert extracted_pages(pages.where("false")).collect() == []
