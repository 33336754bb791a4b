"""Repeated passages, spelling variants and infilling against plain Python, on made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from dbcourier.llm import repeated_passages
from dbcourier.llm.fill_middle import WaveletMatrix, fill_in_middle, restore_text
from dbcourier.llm.repeated_passages import drop_repeated_passages
from dbcourier.llm.spelling import count_words, group_variants

DOCS = "doc_id long, text string"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


# --- repeated passages -------------------------------------------------------------------------

def passages_by_hand(rows, width):
    first, split = {}, lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    for doc_id, text in rows:
        words = split(text)
        for i in range(len(words) - width + 1):
            first[tuple(words[i:i + width])] = min((doc_id, i), first.get(tuple(words[i:i + width]), (doc_id, i)))
    for doc_id, text in rows:
        words, gone = split(text), set()
        for i in range(len(words) - width + 1):
            if first[tuple(words[i:i + width])] < (doc_id, i):
                gone |= set(range(i, i + width))
        yield doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("width", [1, 4, 20])
@pytest.mark.parametrize("piece", [1 << 20, 7])
def test_repeated_windows_are_removed_like_by_hand(spark, monkeypatch, width, piece):
    monkeypatch.setattr(repeated_passages, "PIECE", piece)
    pick, words = random.Random(width), [f"w{i}" for i in range(6)] + ["É", "é", "a b", "\x1f", "Case", "case"]
    shared = [" ".join(pick.choice(words) for _ in range(n)) for n in (3, width, width + 1, 2 * width, 60)]
    rows = [(100, None), (101, ""), (102, " \n\t"), (103, "x " * 4000), (104, "x " * 50), (-5, shared[3])]
    for i in range(40):
        parts = [pick.choice(shared), " ".join(f"{i}-{j}" for j in range(pick.randint(0, 9))), pick.choice(shared)]
        rows.append((i, pick.choice(" \n\t").join(parts)))
    rows += [rows[10], rows[-1]]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], DOCS + ", place int").repartition(5)
    out = drop_repeated_passages(df, width)
    assert out.columns == ["doc_id", "text", "place", "passages"]
    got = Counter((r.doc_id, r.passages.n_words, r.passages.n_removed, r.text) for r in out.collect())
    assert got == Counter(passages_by_hand(rows, width))


def test_documents_without_ids_keep_one_copy_of_a_passage(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, text + " more"), (None, None)]
    out = drop_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(r.passages.n_removed for r in out) == [0, 0, 30]
    known = drop_repeated_passages(spark.createDataFrame(rows + [(7, text)], DOCS)).collect()
    assert {r.passages.n_removed for r in known if r.doc_id == 7} == {0}
    assert drop_repeated_passages(spark.createDataFrame([], DOCS)).count() == 0


# --- spelling variants ---------------------------------------------------------------------------

def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def variants_by_hand(n):
    near = {w: [v for v in n if v != w and one_edit(v, w)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 10 * n[w]}
    for w in n:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, n[w], len(near[w]), n.get(form.get(w))


def test_variants_match_all_pairs(spark):
    pick = random.Random(3)
    n = {"".join(pick.choice("abÿ") for _ in range(pick.randint(1, 6))): 10 ** pick.randint(0, 4) for _ in range(400)}
    n |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "aaaaaaaaaa": 5000, "alone": 3}  # a long path of forms
    got = group_variants(spark.createDataFrame(list(n.items()), "word string, n long"))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert {tuple(r) for r in got.collect()} == set(variants_by_hand(n)) and got.count() == len(n)
    assert group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


def test_words_are_whole_runs_with_planted_errors(spark):
    texts = ["Größere GRößERE größere_Häuser", "abcdefg1hijklmn abcdef", None, "", "spelling " * 3000, "ΑΒΓabcdefgh", "spelling"]
    rows = [(i, t) for i, t in enumerate(texts * 20)] + [(None, "spelling")]
    want = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            want[run if h % 31 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    got = count_words(spark.createDataFrame(rows, DOCS))
    assert {r.word: r.n for r in got.collect()} == {w: n for w, n in want.items() if len(w) >= 7 and n >= 2}


# --- fill in the middle ----------------------------------------------------------------------------

def test_ranks_equal_counts():
    symbols = np.random.RandomState(1).randint(0, 4, 1000).astype(np.uint8)
    index, at = WaveletMatrix(symbols, 2), np.array([0, 1, 63, 64, 65, 500, 999, 1000])
    for symbol in range(4):
        assert index.rank(symbol, at).tolist() == [int((symbols[:p] == symbol).sum()) for p in at]
    assert WaveletMatrix(symbols[:0], 2).rank(1, np.array([0])).tolist() == [0]


def test_texts_are_cut_between_units_and_restored(spark):
    samples = [None, "", "a", "é", "Two words.", "日本語 text\nwith 😀 and é", "tight<P>text", "<", "<S", "M>", "a<b <P < S> M>",
               "word " * 30000, "x" * 5000, "\x00 \t"]
    rows = [(i, t, "kept") for i, t in enumerate(samples * 12)] + [(None, "no id", None), (3, samples[3], "kept")]
    df = spark.createDataFrame(rows, DOCS + ", form string").repartition(3)
    out = fill_in_middle(df)
    assert out.columns == ["doc_id", "text", "form", "fim"]
    got = Counter(tuple(r) for r in out.select("doc_id", "text", "fim.*", restore_text(out.text, out.fim.form)).collect())
    want, forms = Counter(), Counter()
    for doc_id, text, _ in rows:
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "")
        digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        draw = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
        low, high = sorted(d % (len(units) + 1) for d in draw[:2])
        prefix, middle, suffix = ("".join(part) for part in (units[:low], units[low:high], units[high:]))
        if not text or re.search("<[PSM]>", text) or draw[2] % 100 >= 90:
            form, new, sizes = "plain", text, (None, None)
        else:
            form = "spm" if draw[3] % 100 < 20 else "psm"
            new = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
            sizes = len(prefix), len(middle)
        forms[form] += 1
        want[doc_id, new, len(units), form, *sizes, text] += 1
    assert got == want and len(forms) == 3
    assert fill_in_middle(df.limit(0)).count() == 0
