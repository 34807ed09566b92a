"""Operators that compare documents with each other, against brute force on small tables."""

import os
import random
import zlib

import numpy as np
from pyspark.sql import functions as F

from folio.llm.components import connected_components
from folio.llm.packing import WordTokens, best_fit_packing, plan
from folio.llm import simhash
from folio.llm.simhash import VantageTree, fingerprint, sharded, simhash_groups, spanning_links
from folio.llm.tables import with_python


def roots(nodes, pairs):
    """Smallest reachable node of each, by repeated passes over all pairs."""
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components(spark):
    rng = random.Random(7)
    pairs = [(i, i + 1) for i in range(100, 140)] + [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(500, 500), (None, 3)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    known = [p for p in pairs if None not in p]
    assert got == roots({x for p in known for x in p}, known)


def test_fingerprint_uses_the_hash_of_spark(spark):
    docs = spark.createDataFrame([("Aé  b\tC d",), ("one",)], "text string")
    hashes = [[F.xxhash64(F.lit(s)) for s in shingles] for shingles in (["aé b c", "b c d"], ["one"])]
    for text, columns in zip(["Aé  b\tC d", "one"], hashes):
        values = [v % 2**64 for v in docs.select(*columns).first()]
        expected = sum(1 << b for b in range(64) if 2 * sum(v >> b & 1 for v in values) > len(values))
        assert fingerprint(text) == expected
    assert fingerprint(" \n") == 0


def test_shards_keep_every_close_pair_together():
    rng = np.random.default_rng(8)
    base = rng.integers(0, 2**64, 150, dtype="u8")
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (600, 3), dtype="u8"), axis=1)
    prints = np.unique(np.concatenate([base, rng.choice(base, 600) ^ flips, base[0] ^ (np.uint64(1) << np.arange(64, dtype="u8"))]))
    tree = VantageTree(prints[::3], 2, 20)
    links = [(int(a), int(to)) for _, own in tree.deal(prints) for members, to in spanning_links(own, 2, part=16, tile=500) for a in members]
    close = np.bitwise_count(prints[:, None] ^ prints) <= 2
    nodes = [int(p) for p in prints]
    assert tree.shards > 5
    assert roots(nodes, links) == roots(nodes, [(int(prints[a]), int(prints[b])) for a, b in zip(*np.nonzero(close)) if a < b])


def test_shards_stay_small_and_whole_when_divided_again(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SLAB", 100)
    rng = np.random.default_rng(9)
    base = rng.integers(0, 2**64, 2000, dtype="u8")
    near = base ^ (np.uint64(1) << rng.integers(0, 64, 2000, dtype="u8")) ^ (np.uint64(1) << rng.integers(0, 64, 2000, dtype="u8"))
    prints = spark.createDataFrame([(int(p),) for p in np.unique(np.concatenate([base, near])).view("i8")], "print long")
    shards = {}
    for r in sharded(with_python(prints), 2, sample_rows=256, shard_size=100).collect():
        shards.setdefault(r.print, set()).add(r.shard)
    assert len(shards) == prints.count()
    assert all(shards[a] & shards[b] for a, b in zip(base.view("i8").tolist(), near.view("i8").tolist()))
    sizes = np.unique([s for own in shards.values() for s in own], return_counts=True)[1]
    assert len(sizes) > 50 and sizes.max() < 400


def test_near_copies_share_a_group(spark, odd_docs, no_docs):
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash_groups(odd_docs).collect()}
    assert got[0] == got[1] == got[2] == ("0" * 16, 0)
    assert got[5] == got[6] and got[5][1] == 5 and got[3][1] == 3
    assert simhash_groups(no_docs).collect() == []


TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def test_cached_words_give_the_tokenizers_ids():
    tokens = WordTokens(TOKENIZER)
    parts = ["foo", "Bar", "é", "É", "'s", "don't", " ", "\n", "<|endoftext|>", "12", "!", "..", "İ", "ΑΣ ", "\x1c", "　", "́", "the,", "_", "中文"]
    rng = random.Random(9)
    for _ in range(2000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 9)))
        assert tokens.of(text) == tokens.whole(text)


def test_plans_fill_sequences_without_gaps_or_overlaps():
    rng = random.Random(10)
    for _ in range(200):
        capacity = rng.randint(1, 30)
        counts = {rng.randint(1, capacity): rng.randint(1, 20) for _ in range(rng.randint(0, 10))}
        entries, filled = sorted(plan(counts, capacity)), {}
        for entry, following in zip(entries, entries[1:] + [(None,)]):
            length, rank, sequence, offset = entry
            for k in range((following[1] if following[0] == length else counts[length]) - rank):
                filled.setdefault(sequence + k, []).append((offset, length))
        assert sum(map(len, filled.values())) == sum(counts.values()) and sorted(filled) == list(range(len(filled)))
        for placed in filled.values():
            ends = np.cumsum([n for _, n in sorted(placed)])
            assert [at for at, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= capacity


def test_packing_round_trip(spark, odd_docs, no_docs):
    docs = odd_docs.dropDuplicates(["doc_id"])
    tokens = WordTokens(TOKENIZER)
    ids = {r.doc_id: tokens.whole(r.text or "") + bytes(4) for r in docs.collect()}
    rows = best_fit_packing(docs, TOKENIZER, capacity=512, rank_groups=3).collect()
    ends = {}
    for r in rows:
        part = ids[r.doc_id][4 * r.start : 4 * (r.start + r.length)]
        assert (r.start, len(part), zlib.crc32(part)) == (512 * r.piece, 4 * r.length, r.ids_crc32)
        ends.setdefault(r.sequence_id, []).append((r.offset, r.offset + r.length))
    assert sum(r.length for r in rows) * 4 == sum(map(len, ids.values()))
    for placed in ends.values():
        assert [a for a, _ in sorted(placed)] == [0, *(b for _, b in sorted(placed)[:-1])]
    assert best_fit_packing(no_docs, TOKENIZER).collect() == []
