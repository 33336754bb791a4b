"""Trained operators on made-up texts, exact search against numpy, and the pipeline's odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from dbcourier.llm.language import language_job, learn_languages
from dbcourier.llm.quality import learn_quality, quality_job, score_quality, sure_from
from dbcourier.llm.topk import top_k
from dbcourier.llm.toxicity import build_lexicon, fold, toxicity_job


def test_top_k_matches_numpy_with_ties_and_bad_vectors(spark):
    pick = np.random.RandomState(2)
    vectors = [(i, [float(x) for x in pick.randint(-3, 4, 6) / 4]) for i in range(300)]
    bad = [(300, None), (301, [1.0, None]), (302, [float("nan")]), (303, [float("inf")]), (None, [1.0])]
    df = spark.createDataFrame(vectors + bad, "vec_id long, embedding array<float>")
    whole = np.array([np.floor(256 * np.array(v)) for _, v in vectors]).astype(int)
    want = []
    for q in range(0, 300, 50):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want += [(q, rank, i, score[i]) for rank, i in enumerate(order, 1)]
    assert sorted(tuple(r) for r in top_k(df.where("vec_id % 50 = 0"), df).collect()) == want
    few = df.where("vec_id < 3")
    assert top_k(few, few).count() == 6 and top_k(df.limit(0), df).count() == 0


def test_lexicon_folds_disguises_and_keeps_exceptions():
    # Made-up texts; "zorkish" plays the insult.
    names = [f"n{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    toxic = [f"{n} zorkish {n} went home" for n in names]
    clean = [f"{n} went home with {n}" for n in names] + ["the zorkish lamp is on"] * 2
    lexicon = build_lexicon(toxic, clean)
    assert fold("Z0rk1sh, 42!") == " zorkish 42 "
    assert all(lexicon.score(t) > 0.5 for t in ("you z0rkish man", "ZОRKISH", "a zorkish day"))  # with a Cyrillic letter
    assert all(lexicon.score(t) < 0.5 for t in ("", None, "a fine day", "the zorkish lamp is on"))
    assert build_lexicon([], []).score("zorkish") < 0.5
    # Without a term that tells the classes apart, and with one that nearly all clean texts lack.
    for labelled in (([f"bad {n}" for n in names[:9]], ["fine day"] * 9), (names, names), (toxic, toxic[:1])):
        assert all(build_lexicon(*labelled).score(t) <= 0.25 for t in ("", None, "a fine day", "word " * 500))


def test_languages_of_many_copies_are_learned_once_each(spark):
    # Made-up texts: 20 languages of one text each, copied more often than the sample is large.
    texts = {f"l{i:02}": f"text {chr(97 + i) * 5} of its own" for i in range(20)}
    rows = [(lang, text) for lang, text in texts.items() for _ in range(50)]
    trees = learn_languages(spark.createDataFrame(rows, "lang string, text string"), sample=10)
    assert trees.languages == sorted(texts)
    assert trees.counts.sum() == sum(map(len, texts.values()))


def test_code_lengths_equal_a_plain_context_tree(spark):
    # Made-up texts. "zz" has only texts that teach nothing.
    taught = {"aa": ["abra cadabra " * 9, "abc"], "bb": ["барабан и абрикос " * 5], "cc": ["x"]}
    rows = [(lang, text) for lang, texts in taught.items() for text in texts] + [("zz", ""), ("zz", None), (None, "abra")]
    trees = learn_languages(spark.createDataFrame(rows, "lang string, text string"))
    assert trees.languages == ["aa", "bb", "cc"]

    def plain(lang, text):
        after = [{} for _ in range(4)]  # per order: context -> next byte -> count
        for known in taught[lang]:
            data = b"\n\n\n" + known.encode()
            for i in range(3, len(data)):
                for order in range(4):
                    nexts = after[order].setdefault(data[i - order:i], {})
                    nexts[data[i]] = nexts.get(data[i], 0) + 1
        bits, data = 0.0, b"\n\n\n" + text.encode()
        for i in range(3, len(data)):
            p = 1.0
            for order in (3, 2, 1, 0):
                nexts = after[order].get(data[i - order:i], {})
                total = sum(nexts.values())
                if total < (8 if order == 3 else 1):
                    continue
                if data[i] in nexts:
                    p *= nexts[data[i]] / (total + len(nexts))
                    break
                p *= len(nexts) / (total + len(nexts))
            else:
                p /= 256
            bits -= np.log2(p)
        return bits

    texts = ["abracadabra", "", None, "барабан", "новый текст 42", "x" * 50]
    want = [[plain(lang, text or "") for lang in taught] for text in texts]
    assert np.allclose(trees.code_lengths(texts), want, rtol=1e-5)
    whole = "abra барабан " * 40_000  # scored in several pieces
    assert np.allclose(trees.code_lengths([whole, "abc"])[1], trees.code_lengths(["abc"])[0])
    assert trees.score([whole, "барабан", "1 2", None])[1:] == [("bb", trees.score(["барабан"])[0][1]), ("und", 0.0), ("und", 0.0)]
    assert learn_languages(spark.createDataFrame([("zz", "")], "lang string, text string")).score(["abc"]) == [("und", 0.0)]


def test_one_view_teaches_the_other(spark):
    # Made-up corpus: the source tells good from bad documents, and so does the length of words. Labelled ones
    # have words of 3 or 4 letters only; what 5 to 8 letters mean can only be learned from the other view.
    rows = [(i, " ".join(["abcdefgh"[:3 + i % 6]] * (20 + i % 7)), "en", "good" if i % 2 == 0 else "bad", 100, "x") for i in range(1800)]
    rows += [(i, rows[i % 6][1], None, None, None, None) for i in range(5000, 5060)] + [(None, None, None, None, None, None), (9000, "", "", "", 0, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, label string")
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(1800) if i % 6 < 2] + [(3, None), (None, 1)], "doc_id long, quality int")

    def right(rounds):
        model = spark.sparkContext.broadcast(learn_quality(documents, labels, rounds=rounds))
        scores = {r.doc_id: r.score for r in score_quality(documents, model).collect()}
        assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
        return sum((scores[i] >= 0.5) == (rows[i % 6][0] % 2 == 0) for i in range(5000, 5060))

    assert right(rounds=3) == 60 > right(rounds=0)
    model = spark.sparkContext.broadcast(learn_quality(documents, labels.limit(0)))
    assert {r.score for r in score_quality(documents, model).collect()} == {0.5}


def test_a_view_that_knows_only_the_share_of_classes_teaches_nothing():
    pick = np.random.RandomState(1)
    y = (pick.rand(3000) < 0.86).astype(int)
    assert np.isinf(sure_from(pick.rand(3000), y)).all()
    low, high = sure_from(y + pick.rand(3000) * 0.9, y)
    assert 0.7 < low < 1.1 and 0.7 < high < 1.1


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    toxic = toxicity_job(spark, sf001).where("held_out").join(labels, "doc_id")
    assert toxic.where("predicted = toxic").count() >= 0.95 * toxic.count()
    language = language_job(spark, sf001).where("held_out").join(documents, "doc_id")
    assert language.where("lang = lang_pred").count() >= 0.97 * language.count()
    quality = quality_job(spark, sf001).join(labels, "doc_id")
    assert quality.where("keep = (quality = 1)").count() >= 0.95 * quality.count()


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_keep_columns_and_survive_odd_rows(spark, sf0001, stage):
    rows = [(1, None, None, None, None), (None, "some text", "en", "a", 9), (2, "", "en", None, 0), (3, "word " * 40000, "en", "a", 1),
            (4, "one two three four five six", "en", "a", 1), (4, "one two three four five six", "en", "a", 1)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    run = dict(corpus_pipeline.STAGES)[stage]
    for frame in (spark.createDataFrame(rows, schema), spark.createDataFrame([], schema)):
        out = run(spark, frame, sf0001)
        if stage != "packing":
            assert out.columns == frame.columns
            assert out.count() == frame.count() - (stage == "ngram_join" and frame.count() > 0)
        else:
            assert {r.doc_id for r in out.collect()} == {r[0] for r in frame.collect()}
