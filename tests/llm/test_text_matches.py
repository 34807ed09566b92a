"""Passages, leaks and personal data, against plain-Python readings on small made-up tables."""

import random
import re


from folio.llm.decontamination import benchmark_overlaps
from folio.llm.personal_data import personal_data
from folio.llm.repeated_passages import without_repeats
from folio.llm.reports import repeated_passage_report


def words(rng, n):
    return ["".join(rng.choices(["ba", "do", "ki", "lu", "me", "ra", "so", "tu"], k=3)) for _ in range(n)]


def test_leaks_survive_substitutions_and_chance_phrases_do_not(spark, odd_docs, no_docs):
    rng = random.Random(1)
    items = [words(rng, n) for n in (15, 30, 45)] + [None]
    benchmark = spark.createDataFrame([(i, w and " ".join(w).capitalize() + ".") for i, w in enumerate(items)], "item_id long, text string")
    docs, expected = [], set()
    for doc_id in range(60):
        text = words(rng, rng.randint(20, 200))
        if doc_id < 30:
            leaked = list(items[doc_id % 3])
            for at in rng.sample(range(15), 2 if doc_id % 2 else 0):
                leaked[at] = "other"
            text[10:10] = leaked
            expected.add((doc_id, doc_id % 3))
        else:  # nine words are a phrase, not a leak
            text[5:5] = items[doc_id % 3][:9]
        docs.append((doc_id, ", ".join(text)))
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert benchmark_overlaps(odd_docs, benchmark).collect() == benchmark_overlaps(no_docs, benchmark).collect() == []
    assert benchmark_overlaps(odd_docs, benchmark.where("false")).collect() == []


def test_short_items_are_found_wherever_enough_words_agree(spark):
    rng = random.Random(9)
    items = [words(rng, n) for n in range(1, 13)]
    docs = []
    for doc_id in range(96):
        leaked = list(items[doc_id % 12])
        for at in rng.sample(range(len(leaked)), min(len(leaked), doc_id // 12 % 4)):
            leaked[at] = "other"
        docs.append(words(rng, rng.randint(0, 9)) + leaked + words(rng, rng.randint(0, 9)))
    agreeing = lambda doc, item: max(
        sum(0 <= i + shift < len(doc) and doc[i + shift] == t for i, t in enumerate(item)) for shift in range(-len(item), len(doc))
    )
    expected = {(d, i, n) for d, doc in enumerate(docs) for i, item in enumerate(items) if 5 * (n := agreeing(doc, item)) >= 4 * len(item)}
    tables = [spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{key} long, text string") for rows, key in ((docs, "doc_id"), (items, "item_id"))]
    assert {(r.doc_id, r.item_id, r.agreeing) for r in benchmark_overlaps(*tables).collect()} == expected


def test_only_later_copies_of_a_passage_go(spark, odd_docs, no_docs):
    rng = random.Random(2)
    sentence = lambda: " ".join(words(rng, rng.randint(12, 18))).capitalize() + ". "
    passage = "".join(sentence() for _ in range(4))
    texts = [sentence() + sentence() + (passage if i % 3 == 0 else "") + sentence() + sentence() for i in range(9)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, text in enumerate(texts):
        repeats = i in (3, 6)
        assert got[i].text == (text.replace(passage, "") if repeats else text)
        assert (got[i].n_removed, got[i].copies_of) == ((4, [0]) if repeats else (0, []))
    assert {r.doc_id for r in without_repeats(docs, changed_only=True).collect()} == {3, 6}
    assert len(without_repeats(odd_docs.dropDuplicates(["doc_id"])).collect()) == 13
    assert without_repeats(no_docs).collect() == []


def test_passages_of_short_sentences_go(spark):
    rng = random.Random(5)
    line = lambda n: " ".join(words(rng, n)).capitalize() + "."
    passage = "".join(line(rng.randint(1, 6)) + "\n" for _ in range(30))
    texts = [f"\n{line(15)}\n{passage}{line(15)}" for _ in range(3)] + ["Yes. " * 50]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_removed) for r in without_repeats(docs).collect()}
    assert got == {0: (texts[0], 0), 1: (texts[1].replace(passage, ""), 30), 2: (texts[2].replace(passage, ""), 30), 3: ("Yes. " * 20, 30)}


def plain_repeats(texts, least_words):
    """Sentences of every text that lie in a run which occurs before, by trying all runs."""
    split = [[s.split() for s in re.findall(r"[^.]*\.\s*", text)] for text in texts]
    seen, gone = {}, [set() for _ in texts]
    for doc, parts in enumerate(split):
        for at in range(len(parts)):
            for end in range(at + 2, len(parts) + 1):
                if sum(map(len, parts[at:end])) >= least_words:
                    first = seen.setdefault(str(parts[at:end]), (doc, at))
                    behind = first[1] + end - at if first[0] == doc else at
                    gone[doc] |= set(range(max(at, behind), end)) if first != (doc, at) else set()
    return [len(g) for g in gone]


def test_shortest_runs_find_what_all_runs_find(spark):
    rng = random.Random(6)
    lines = [" ".join(words(rng, n)) + ". " for n in (1, 1, 2, 3, 5, 8, 13, 21, 25)]
    stock = ["".join(rng.choices(lines, k=rng.randint(2, 9))) for _ in range(12)]
    texts = ["".join(rng.choice(stock) + " ".join(words(rng, 4)) + ". " for _ in range(rng.randint(1, 4))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.n_removed for r in without_repeats(docs).collect()} == dict(enumerate(plain_repeats(texts, 20)))


def test_passage_report_lists_every_document(spark, tmp_path):
    text = "One sentence of these has ten words in it, exactly. " * 2
    docs = [(1, text), (2, text), (3, "Nothing of this occurs elsewhere."), (4, None)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r.text for r in repeated_passage_report(spark, str(tmp_path)).collect()}
    assert got == {1: text, 2: "", 3: docs[2][1], 4: ""}


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def plain_entities(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = (
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    )
    return [(kind, m.start(), m.end()) for kind, rule, keep in rules for m in re.finditer(rule, text) if keep(m)]


def test_entities_equal_a_plain_reading(spark, odd_docs, no_docs):
    # Addresses and numbers made up for the test.
    parts = ["a@b.co", "a.b", "@", "x-1.org", "+", "1.2.3.4", "300", ".", "4111 1111 1111 1111", "4111-1111", "+61 (2) 1234 567", " ", "-", "é", "00000255", "7", "\n"]
    rng = random.Random(3)
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)] + ["1 " * 30_000, "a" * 60_000 + "@", "1" * 60_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans if s.kind != "term"] for r in personal_data(docs).collect()}
    assert got == {i: plain_entities(t) for i, t in enumerate(texts)}
    assert all(r.spans == [] for r in personal_data(odd_docs).collect()) and personal_data(no_docs).collect() == []


def test_terms_that_give_an_entity_away_are_marked(spark):
    rng = random.Random(4)
    other = lambda n: " ".join(words(rng, n))
    texts = [f"{other(9)} Quillon wrote from q@mail.example about the {other(9)}" for _ in range(5)]
    texts += [f"{other(9)} about the {other(9)}" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data(docs).where("size(spans) > 0").collect():
        marked = {texts[row.doc_id][s.start : s.end] for s in row.spans}
        assert marked == {"q@mail.example", "Quillon", "wrote", "from"}


def test_copies_and_rare_entities_keep_their_terms(spark):
    rng = random.Random(7)
    other = lambda n: " ".join(words(rng, n))
    # Names and addresses made up for the test.
    texts = [f"{other(9)} Quillon wrote from q@mail.example about the {other(9)}" for _ in range(5)]
    texts += [f"about the {other(40)} wrote from {other(40)}" for _ in range(400)]
    texts += [f"{texts[9]} Zabriskie wrote from z@mail.example about the {texts[10]}"] + texts[:1] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = personal_data(docs).where("size(spans) > 0").collect()
    assert len(rows) == 26
    for row in rows:
        marked = {texts[row.doc_id][s.start : s.end] for s in row.spans}
        assert marked == ({"z@mail.example", "Zabriskie"} if row.doc_id == 405 else {"q@mail.example", "Quillon"})


def test_entities_and_their_terms_leave_the_text(spark):
    rng = random.Random(8)
    # A name and an address made up for the test.
    texts = [f"Zabriskie, z@mail.example, about {i}" for i in range(5)] + ["about " + " ".join(words(rng, 9)) for _ in range(60)] + [None]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, "another text")], "doc_id long, text string")
    got = sorted((r.doc_id, r.text) for r in personal_data(docs).collect())
    clean = [f"<term>, <email>, about {i}" for i in range(5)] + texts[5:-1] + [""]
    assert got == sorted([*enumerate(clean), (0, "another text")])


def test_terms_far_from_an_entity_are_marked(spark):
    rng = random.Random(9)
    # Names and addresses made up for the test.
    texts = [f"q{i}@mail.example " + " ".join(words(rng, 300)) + f" Zabriskie{i}" for i in range(3)]
    texts += [" ".join(words(rng, 400)) for _ in range(300)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in personal_data(docs).where("size(spans) > 0").collect():
        assert {texts[row.doc_id][s.start : s.end] for s in row.spans} == {f"q{row.doc_id}@mail.example", f"Zabriskie{row.doc_id}"}


def test_a_long_text_of_entities_and_terms_makes_no_pairs_of_all(spark):
    # Addresses made up for the test.
    text = " ".join(f"name{i}x a{i}@mail.example" for i in range(20_000))
    docs = spark.createDataFrame([(0, text)] + [(i, f"about {i}") for i in range(1, 400)], "doc_id long, text string")
    row = personal_data(docs).where("doc_id = 0").first()
    assert row.text == " ".join(["<term> <email>"] * 20_000)
