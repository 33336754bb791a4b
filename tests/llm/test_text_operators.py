"""Corpus operators against plain Python versions, on small texts made up for these tests."""

from __future__ import annotations

import os
import random
import re
import struct
from collections import Counter, defaultdict

import pytest

from dbcourier.llm import ngram_join, packing
from dbcourier.llm.credentials import KINDS as SECRET_KINDS
from dbcourier.llm.credentials import scan_secrets
from dbcourier.llm.decontaminate import contaminated, mark_contamination
from dbcourier.llm.line_dedup import LineRuns, dedup_lines, drop_lines
from dbcourier.llm.personal_data import KINDS, find_personal_data
from dbcourier.session import new_run_dir

DOCS = "doc_id long, text string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def as_rows(df):
    return Counter(tuple(r) for r in df.collect())


# --- lines -----------------------------------------------------------------------------------

def lines_by_hand(texts, at_least):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(ASCII_LOWER)
    seen = Counter(k for t in texts for k in {key(x) for x in (t or "").split("\n")})
    for text in texts:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or seen[key(x)] < at_least]
        yield len(lines), len(lines) - len(kept), "\n".join(kept)


LINE_TEXTS = ["Same line\nown 1", " same LINE\t\nown 2\nsame line", "own 3\nsame line", "É\nx", "é\nx", "É\n\n\nx\n",
              None, "", "\n", "same line"] + ["x\n" * 3000 + "long"]


def test_common_lines_are_dropped_like_by_hand(spark):
    df = spark.createDataFrame([(i, t, i) for i, t in enumerate(LINE_TEXTS)], DOCS + ", row_hash int")
    out = dedup_lines(df, common_at=3, detail="n")
    got = {r.doc_id: (r.n.n_lines, r.n.n_dropped, r.text or "") for r in out.collect()}
    assert got == dict(enumerate(lines_by_hand(LINE_TEXTS, 3)))
    assert out.columns == ["doc_id", "text", "row_hash", "n"]


def test_line_runs_compact_and_agree_with_one_batch(spark):
    texts = LINE_TEXTS * 3
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).cache()
    runs = LineRuns(spark, new_run_dir(spark, "runs"), common_at=7, fan_in=2)
    for part in range(5):
        runs.add(df.where(f"doc_id % 5 = {part}"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    got = {r.doc_id: r.text or "" for r in drop_lines(df, runs.common()).collect()}
    assert got == {i: kept for i, (_, _, kept) in enumerate(lines_by_hand(texts, 7))}


# --- near duplicates ---------------------------------------------------------------------------

def groups_by_hand(rows, width=5):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = defaultdict(lambda: 10 ** 9)
    for (doc_id, _), g in zip(rows, group):
        least[g] = min(least[g], doc_id)
    return Counter((doc_id, len(s), least[g]) for (doc_id, _), s, g in zip(rows, sets, group))


@pytest.mark.parametrize("tile", [4096, 2])
def test_near_duplicates_match_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(ngram_join, "TILE_SETS", tile)
    pick, words = random.Random(5), [f"w{i}" for i in range(500)]
    rows = [(900, None), (901, ""), (902, " \n"), (903, "One two"), (904, "one\tTWO"), (905, "é"), (906, "É")]
    for _ in range(14):
        base = [pick.choice(words) for _ in range(pick.choice([3, 5, 8, 9, 14, 36, 68, 130]))]
        for _ in range(9):
            text = list(base)
            for _ in range(pick.randint(0, max(1, len(base) // 12))):
                text[pick.randrange(len(text))] = pick.choice(words)
            rows.append((len(rows), " ".join(text + text[:pick.choice([0, 0, 1, len(text) // 6])])))
    rows += [rows[10], rows[-1]]
    assert as_rows(ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS))) == groups_by_hand(rows)


def test_near_duplicates_at_a_low_threshold(spark):
    # Pairs that share 20 of 40 words, exactly the threshold.
    text = lambda pair, words: " ".join(f"p{pair}w{i}" for i in words)
    rows = [row for p in range(150) for row in ((2 * p, text(p, range(30))), (2 * p + 1, text(p, range(10, 40))))]
    found = ngram_join.near_duplicates(spark.createDataFrame(rows, DOCS), percent=50, width=1)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i - i % 2 for i in range(300)}


def test_near_duplicates_of_no_documents(spark):
    assert ngram_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


# --- benchmark passages --------------------------------------------------------------------------

def test_benchmark_windows_match_a_plain_search(spark):
    pick, words = random.Random(9), "a b c dé e1".split()
    text = lambda n: " ".join(pick.choice(words) for _ in range(n))
    items = [(1, text(15)), (2, "Only, THREE words"), (3, None), (4, "..."), (None, text(14)), (10, text(30)), (1, text(13))]
    docs = [(i, text(40) + " " + (item or "") + "-" + text(5)) for i, (_, item) in enumerate(items)]
    docs += [(50, None), (51, ""), (52, "x " * 5000 + "only three words"), (53, "only three word")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER))
    want = {}
    for doc_id, doc in docs:
        w, hits, found = split(doc), set(), set()
        for item_id, item in items:
            p = split(item)
            n = min(13, len(p))
            for i in range(len(w) - n + 1 if n else 0):
                if any(w[i:i + n] == p[j:j + n] for j in range(len(p) - n + 1)):
                    hits |= set(range(i, i + n))
                    found |= {str(item_id)} - {"None"}
        want[doc_id] = len(w), sorted(hits), sorted(found), bool(hits) and 20 * len(hits) >= len(w)
    documents = spark.createDataFrame(docs, DOCS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (10 ** 6, 60):  # in one block, and in several
        marked = mark_contamination(documents, benchmark, max_bytes=size).withColumn("bad", contaminated())
        assert {r.doc_id: (r.found.n_words, r.found.hits, r.found["items"], r.bad) for r in marked.collect()} == want


# --- packing ---------------------------------------------------------------------------------------

def test_ids_of_all_letters_before_marks_are_the_tokenizers_own():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    letters = [c for c in map(chr, range(0x30000)) if c.isalpha() and not "\u4e10" < c < "\u9ff0" and c < "\U00020010"]
    pieces = [f"a{c}{mark}" for c in letters for mark in ".,"]
    want = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in words.tokenizer.encode_batch(pieces, add_special_tokens=False)]
    assert [p for p, ids in zip(pieces, want) if words[p] != ids] == []
    assert words["x" * 100] and "x" * 100 not in words


def test_words_share_ids_whatever_their_case_and_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        words = packing.WordIds(file.read())
    pieces = ["WORDS!?", "Words'", "it's.", "IT'S", "a<|endoftext|>", "<|EndOfText|>", "Éa$$$", "ΟΔΟΣ--", "x≠", "...", "zqxjk%"]
    want = [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in words.tokenizer.encode_batch(pieces, add_special_tokens=False)]
    assert [words[p] for p in pieces] == want
    assert "words" in words and "zqxjk" in words


def test_every_token_is_packed_once(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    tokenizer = Tokenizer.from_file(path)
    texts = [None, "", "Hello, world. It's 3.5!", "É É   x\x1fy", "word. " * 900, "a b\tc\n\nd.,", "ΟΔΟΣ. İx"] * 12
    df = spark.createDataFrame(list(enumerate(texts)), DOCS).repartition(7)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packing.pack_documents(df, path, length=64, windows=2).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
        rows = sorted(pieces[doc_id], key=lambda r: r.start)
        assert b"".join(r.ids for r in rows) == struct.pack(f"<{len(ids)}I", *ids)
        assert [r.start for r in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
        assert {r.doc_tokens for r in rows} == {len(ids)}
    for rows in sequences.values():
        rows.sort(key=lambda r: r.offset)
        assert [r.offset for r in rows] == [sum(x.length for x in rows[:i]) for i in range(len(rows))]
    used = sum(r.length for rows in sequences.values() for r in rows)
    assert used > 0.93 * 64 * len(sequences)
    assert packing.pack_documents(df.limit(0), path).count() == 0


# --- personal data and secrets; all values are made up for the test ------------------------------

def test_personal_data_spans(spark):
    texts = ["é a@b.co, x@y and a@b.c_d@e.f", "1.2.3.4.5.6.7.8 256.1.1.1 000255.1.1.1", "4845-1681-1440-7329 +1 (017) 555-7713.",
             "1" * 30000 + " " + "z" * 50000, "a@" + "b." * 20000 + "c", None, ""]
    got = {r.doc_id: [(KINDS[s.kind], s.start, s.end) for s in r.base]
           for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {0: [("email", 2, 8), ("email", 18, 23), ("email", 23, 29)],
                   1: [("ip", 0, 7), ("ip", 8, 15), ("ip", 26, 38)],
                   2: [("card", 0, 19), ("phone", 20, 37)], 3: [], 4: [("email", 0, 40003)], 5: [], 6: []}


def added_spans(spark, texts):
    return {r.doc_id: [(KINDS[s.kind], texts[r.doc_id][s.start:s.end]) for s in r.spans if s not in r.base]
            for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect() if r.spans != r.base}


def card_number(i):
    """A made-up card number with a right check digit."""
    body = f"4{i * 7919 % 10 ** 14:014d}"
    total = sum(d if at % 2 else sum(divmod(2 * d, 10)) for at, d in enumerate(map(int, body)))
    digits = body + str(-total % 10)
    return " ".join(digits[at:at + 4] for at in range(0, 16, 4))


def test_disguised_and_adjoining_personal_data_is_added(spark):
    # Made-up addresses and numbers; as many disguised as plain ones.
    plain = [f"write to user{i}@host{i % 7}.com or pay with {card_number(i)}, not {card_number(i)[:-1]}{(int(card_number(i)[-1]) + 1) % 10}"
             for i in range(1, 121)]
    disguised = [f"write to user{i} (at) host{i % 7} (dot) com. Thanks" for i in range(120)]
    adjoining = [f"card {card_number(i)} 12345 in stock" for i in range(200, 260)]
    other = ["open (at) 9.30 today", "we met (at) noon. Then we left"]
    texts = plain + disguised + adjoining + other
    want = {len(plain) + i: [("email", f"user{i} (at) host{i % 7} (dot) com")] for i in range(120)}
    want |= {len(plain) + 120 + i: [("card", card_number(200 + i))] for i in range(60)}
    assert added_spans(spark, texts) == want


def test_order_numbers_that_pass_the_check_by_chance_are_left_out(spark):
    # Made-up numbers. Order numbers look like cards, and nine of ten fail the check; those before a further number pass it.
    def order_number(i):
        return card_number(i)[:-1] + str(i * 7 % 10)

    plain = [f"please charge card {card_number(i)} and ship order number {order_number(i)} today" for i in range(1, 301)]
    orders = [f"ship order number {card_number(i)} 12345 today" for i in range(400, 440)]
    cards = [f"please charge card {card_number(i)} 12345 today" for i in range(500, 540)]
    texts = plain + orders + cards
    first = len(plain) + len(orders)
    assert added_spans(spark, texts) == {first + i: [("card", card_number(500 + i))] for i in range(40)}


def test_few_numbers_teach_among_many_others(spark):
    # Made-up numbers: 60 cards and order numbers, and 400,000 candidates for addresses that are none.
    plain = [f"please charge card {card_number(i)} and ship order number {card_number(i)[:-1]}{(int(card_number(i)[-1]) + 1) % 10} today"
             for i in range(1, 61)]
    orders = [f"ship order number {card_number(i)} 12345 today" for i in range(400, 410)]
    cards = [f"please charge card {card_number(i)} 12345 today" for i in range(500, 510)]
    texts = plain + orders + cards + [" ".join(f"{300 + i}.{j}.1.1" for j in range(2000)) for i in range(200)]
    first = len(plain) + len(orders)
    assert added_spans(spark, texts) == {first + i: [("card", card_number(500 + i))] for i in range(10)}


def test_personal_data_is_added_without_examples(spark):
    texts = ["ask bob (at) example (dot) org", "ask nobody"]  # made up
    assert added_spans(spark, texts) == {0: [("email", "bob (at) example (dot) org")]}


def test_weak_credentials_need_company(spark):
    alone, together = "pwd=abc12", "user=bob pwd=abc12 https://db.example.com/x"
    far = "user=bob" + " filler" * 60 + " pwd=abc12"
    texts = [alone, together, far, 'token: "0123456789abcdef0123456789abcdef"', "AKIA" + "B" * 12, "token=secret: abcdefghij", None, ""]
    got = {r.doc_id: [(SECRET_KINDS[s.kind], s.start, s.end) for s in r.spans]
           for r in scan_secrets(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {0: [], 1: [("identifier", 0, 8), ("secret", 9, 18), ("endpoint", 19, 43)], 2: [],
                   3: [("assign", 0, 40), ("hex", 8, 40)], 4: [("access", 0, 16)], 5: [], 6: [], 7: []}
