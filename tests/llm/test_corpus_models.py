"""Token alignment, whitening and the language model against plain versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bankpanel.llm import language_model
from bankpanel.llm.language_model import HEAD, HEAD_CLASSES, MEMBERS, Maxent, Vocabulary, score_texts, tail_class, tokens_of
from bankpanel.llm.spectrum import eigenvalues_above, leading_eigenvectors
from bankpanel.llm.token_alignment import Aligner, align_tokenizers, byte_level_tokens, piece_tokens
from bankpanel.llm.whitening import whiten

TEXTS = [
    "The cat sat on the mat.", "The cat sat on the mat.", "Der Hund läuft,\n\nschnell!  Ja", "<|endoftext|> and <s> <0x41> are plain text", "漢字 ½ ﬁ é\t",
    "marks ▁ are not given back", "", None, " ", "a" * 3000, "x\r\n" * 50, "42 42 42 1999", "tail\x1cof\x85odd\xa0spaces   here",
]


@pytest.fixture(scope="module")
def documents(spark):
    # Columns that operators use inside must not get in the way.
    return spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, row int, pair string").repartition(4)


def by_id(df):
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def plain_alignment(texts):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as file:
        bytes_a, bytes_b = byte_level_tokens(file.read()), piece_tokens(second)
    found, links = [], []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(bytes_b[i] for i in b) != (f" {text}".encode() if text else b""):
            a = b = []
        ends_a, ends_b = np.cumsum([len(bytes_a[i]) for i in a]), np.cumsum([len(bytes_b[i]) for i in b])
        groups, start = [], 0
        for end in sorted(set(ends_a.tolist()) & set(ends_b.tolist())):
            groups.append([[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, ends_a), (b, ends_b))])
            start = end
        shown = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups)
        links.append([(g[0][-1], g[1][-1]) for g in groups])
        found.append((len(a), len(b), len(groups), len(groups), hashlib.sha256(shown.encode()).hexdigest() if groups else ""))
    count, best = Counter(x for some in links for x in some), defaultdict(int)
    for (_, b), n in count.items():
        best[b] = max(best[b], n)
    return {i: (*f[:4], sum(count[x] == best[x[1]] for x in some), sum(count[x] for x in some), f[4]) for i, (f, some) in enumerate(zip(found, links))}


@pytest.mark.parametrize("common_pairs", [1 << 18, 30, 0])
def test_alignment_equals_plain_version(documents, common_pairs):
    assert by_id(align_tokenizers(documents, common_pairs=common_pairs)) == plain_alignment(TEXTS)


def test_alignment_of_long_white_space_and_no_rows(documents):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        found = Aligner(a.read(), b.read()).align([" " * 1_200_000 + "x", "x"])
    assert (found.sizes > 0).all()
    assert align_tokenizers(documents.where("false")).count() == 0


def test_spectrum_counts_and_vectors():
    chance = np.random.default_rng(3)
    for size in (1, 2, 3, 8, 30):
        for values in (chance.random(size), np.ones(size), np.round(3 * chance.random(size)), 10.0 ** chance.uniform(-6, 3, size)):
            turn, _ = np.linalg.qr(chance.normal(size=(size, size)))
            matrix = (turn * values) @ turn.T
            matrix = (matrix + matrix.T) / 2
            assert eigenvalues_above(matrix, values.mean() + 0.01) == (values > values.mean() + 0.01).sum()
            found, vectors = leading_eigenvectors(matrix, 4)
            top = np.sort(values)[::-1][:4]
            np.testing.assert_allclose(found, top[: len(found)], atol=1e-12 * max(1, top[0]))
            assert (top[len(found) :] <= 1e-9 * top[0]).all()
            np.testing.assert_allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
            np.testing.assert_allclose(matrix @ vectors.T, vectors.T * found, atol=1e-11 * max(1, top[0]))


def test_whitening_equals_plain_version(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).tolist()
    odd = [vectors[0], vectors[0], None, [None] * 6, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, x int").repartition(3)).toPandas().sort_values(["vec_id", "component"])
    whole = np.floor(256 * np.array(vectors + odd[:2])).astype(int)
    fit = np.unique(whole, axis=0)
    centred = fit - fit.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
    white = (whole - fit.mean(0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = found["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(got * np.sign((got * white).sum(0)), white, atol=1e-9)
    assert found["deviation"].to_numpy()[::4].tolist() == ((len(fit) * whole - fit.sum(0)) ** 2).sum(1).tolist()
    np.testing.assert_allclose(found["explained"].to_numpy()[:4], values[::-1][:4] / values.sum())
    assert set(found["n"]) == {len(fit)} and found["identity_error"].max() < 1e-9


def test_whitening_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], schema)).count() == 0
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    # Two lengths are whitened apart; two points vary in one direction.
    found = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0]), (3, [1.0]), (4, [2.0])], schema)).collect()
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in found) == [(i, 1, 1.0) for i in (1, 2, 3, 4)]


@pytest.mark.parametrize("common_words", [1 << 20, 40, 0])
def test_base_scores_equal_plain_version(spark, documents, common_words):
    found = by_id(score_texts(documents, F.col("doc_id") % 3 != 2, common_words=common_words))
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in TEXTS]
    count = Counter(w for i, some in enumerate(words) if i % 3 != 2 for w in some)
    total = sum(count.values())
    for i, some in enumerate(words):
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in some)
        assert found[i][:3] == (len(some), sum(w in count for w in some), total)
        assert found[i][3] == pytest.approx(base) and found[i][4] < 0


def test_nothing_to_learn_from(documents):
    assert {r[1:3] for r in by_id(score_texts(documents, F.lit(None).cast("boolean"))).values()} == {(0, 0)}
    assert score_texts(documents.where("false"), F.lit(True)).count() == 0


def test_model_probabilities_sum_to_one_and_learn():
    text = " ".join(["one two three four"] * 400)
    words = tokens_of(text)
    count = Counter(words)
    tokens, distinct = np.zeros((2, 96), np.int64)
    for w, n in count.items():
        tokens[tail_class(w)] += n
        distinct[tail_class(w)] += 1
    vocabulary = Vocabulary(list(count), np.array(list(count.values())), tokens, distinct, len(words), len(count))
    codes = vocabulary.codes[[vocabulary.place[w] for w in words]]
    first = np.arange(len(codes)) == 0
    model = Maxent(vocabulary.bias)
    before = model.run(codes, first).mean()
    for _ in range(5):
        model.run(codes, first, 0.3)
    assert model.run(codes, first).mean() > before / 4
    # All outcomes after the same two words: each frequent word, and each class of other words.
    outcomes = [*vocabulary.codes[vocabulary.codes < HEAD], *range(HEAD, HEAD + 96)]
    chance = [np.exp(model.run(np.array([codes[0], codes[1], o]), np.array([True, False, False]))[2]) for o in outcomes]
    assert sum(chance) == pytest.approx(1, abs=1e-4) and HEAD == HEAD_CLASSES * MEMBERS


def test_held_out_texts_are_more_likely_than_by_counts(spark):
    chance = np.random.default_rng(2)
    kinds = [[f"{a}{b}" for b in "abcdefghij"] for a in ("ka", "lo", "mi")]
    rows = [(i, " ".join(chance.choice(kinds[i % 3], 60))) for i in range(600)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") >= 60).where("doc_id < 60").agg(F.sum("base_score"), F.sum("score")).first()
    assert found[1] > 0.85 * found[0]


def test_gradients_of_equal_rows_add_up():
    chance = np.random.default_rng(7)
    rows, values = np.r_[chance.integers(0, 300, 900), np.full(40, 5)], chance.normal(size=(940, 8)).astype(np.float32)
    found, sums = language_model._sums_by_row(rows, values)
    want = np.zeros((300, 8))
    np.add.at(want, rows, values)
    assert sorted(found) == sorted(set(rows.tolist()))
    np.testing.assert_allclose(sums, want[found], atol=1e-4)


def test_weights_travel_in_small_pieces(documents, monkeypatch):
    sizes, array_sums = [], language_model.array_sums

    def measured(*args):
        found = array_sums(*args)
        sizes.extend(v.nbytes for v in found.values())
        return found

    monkeypatch.setattr(language_model, "array_sums", measured)
    assert score_texts(documents, F.lit(True)).count() == len(TEXTS)
    assert 0 < max(sizes) < 1 << 20
