"""Language scores against a plain recursion, and the places of many secrets in one text."""

from __future__ import annotations

import itertools
import math
import random
import re

import numpy as np
from pyspark.sql import functions as F

from matchform.llm import packing, secret_scan
from matchform.llm.arrays import running
from matchform.llm.language_id import PieceModel, is_strange, vocabulary_pieces, word_counts


def test_word_scores_sum_all_cuts_over_the_whole_vocabulary():
    pieces = vocabulary_pieces(packing.default_tokenizer("piece_bpe_32k.model"))
    model = PieceModel.untrained(pieces, ["one", "two"])
    model.probability = np.random.default_rng(1).random(model.probability.shape) * 1e-3
    letters = [np.array([list(map(ord, p))], np.uint64) for p in pieces]
    chances = {p: model.probability[np.searchsorted(model.keys, PieceModel.hashes(x)[0])] for p, x in zip(pieces, letters)}
    words = ["a", "the", "representation", "responsibility" * 3, "springframeworkß梦" * 12, "x" * 25, "梦ωж" * 9]
    assert max(map(len, pieces)) > 12
    for word, found in zip(words, model.word_scores(words)):
        for language in (0, 1):
            sums = [1.0]
            for end in range(1, len(word) + 1):
                fits = (chances.get(word[start:end], model.probability[-1] if start == end - 1 else None) for start in range(end))
                sums.append(sum(s * c[language] for s, c in zip(sums, fits) if c is not None))
            if sums[-1] > 1e-300:
                assert math.isclose(found[language], math.log(sums[-1]), rel_tol=1e-9)
            else:
                assert math.isfinite(found[language])


def test_running_totals(spark):
    values = [[], [3], [1, 2, 3], [random.Random(1).randint(-9, 9) for _ in range(500)]]
    frame = spark.createDataFrame([(v,) for v in values], "v array<int>")
    for r in frame.select("v", running(F.col("v"), lambda a, b: a + b).alias("sums"), running(F.col("v"), F.greatest).alias("most")).collect():
        assert (r.sums, r.most) == (list(itertools.accumulate(r.v)), list(itertools.accumulate(r.v, max)))


def test_thousands_of_secrets_in_one_text(spark):
    rng = random.Random(1)
    # Invented keys and runs of hexadecimal digits, some of them overlapping.
    parts = ["%016x" % rng.getrandbits(64), "%010x" % 5, "token=%020x" % rng.getrandbits(70), "é", "AKIA" + "ABCDEF0123456789", "api_key: abcdef"]
    text = " ".join(rng.choice(parts) for _ in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    spans = {(s.kind, s.start, s.end) for s in secret_scan.find_secrets(docs).first().spans}
    expected = set()
    for rule in secret_scan.BASE_RULES:
        expected |= {(rule.kind, *m.span()) for m in re.finditer(rule.pattern, text) if len(m[rule.group]) >= rule.least}
    assert spans == expected
    kept, at, kinds = "", 0, [rule.kind for rule in secret_scan.BASE_RULES]
    for start, kind, end in sorted((start, kinds.index(kind), end) for kind, start, end in expected):
        if start >= at:
            kept += text[at:start] + f"[{kinds[kind]}]"
        at = max(at, end)
    assert secret_scan.redact_documents(docs).first().text == kept + text[at:]


def test_every_labelled_text_teaches(spark):
    docs = spark.range(5000).select(F.lit("Ab cd ab").alias("text"), F.when(F.col("id") > 0, "x").alias("lang"))
    assert {(r["lang"], r["word"]): r["times"] for r in word_counts(docs).collect()} == {("x", "ab"): 9998, ("x", "cd"): 4999}


def test_strange_texts_are_told_by_all_labelled_ones(spark):
    rows = [("x", ("x", 1.0, 1000, -1.0))] * 3000 + [("x", ("x", 1.0, 1000, -2.0))] * 2999 + [(None, ("x", 1.0, 1000, -2.7))]
    docs = spark.createDataFrame(rows, "lang string, found struct<lang_pred: string, score: double, letters: long, letter_score: double>")
    assert docs.where(is_strange(F.col("found"), docs)).count() == 1
