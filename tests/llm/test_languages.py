"""Languages of documents: held-out accuracy, planted mixtures, and the estimate against a plain version."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm.languages import (
    BUCKETS,
    ROUNDS,
    add_languages,
    document_languages,
    learn_languages,
    proportions,
    sequence_counts,
)
from tests.conftest import data_root

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "er"], "cc": ["éa", "ção", "ñi", "lh"]}


def prose(lang, words, seed):
    """Made-up words of one made-up language."""
    pick = random.Random(f"{lang}{seed}")
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def languages(spark):
    rows = [(i, prose(lang, 50, i), lang) for i in range(60) for lang in SYLLABLES]
    rows += [(900, None, "aa"), (901, "ka ka", None), (None, "ka ka", "zz")]
    return learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_held_out_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder)
    assert found.count() == truth.count()
    right = found.where("held_out").join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right >= 0.98


def test_single_and_mixed_texts(spark, languages):
    assert languages.names == ["aa", "bb", "cc"]
    texts = {1: prose("aa", 200, -1), 2: prose("aa", 150, -2) + "\n" + prose("cc", 50, -2), 3: prose("bb", 1, 7),
             4: " ".join(prose(lang, 400, -3) for lang in SYLLABLES), 5: prose("bb", 60000, -5)}
    found = {r.doc_id: r for r in add_languages(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), languages).collect()}
    assert found[1].languages == {"aa": 1.0} and found[1].language_share == 1
    assert found[2].language == "aa" and set(found[2].languages) == {"aa", "cc"}
    assert found[3].language == found[5].language == "bb" and set(found[5].languages) == {"bb"}
    assert set(found[4].languages) == set(SYLLABLES)
    assert all(abs(sum(r.languages.values()) - 1) < 1e-6 for r in found.values())


def test_texts_without_letters_and_clashing_columns(spark, languages):
    rows = [(1, None, "x", 1), (2, "", "x", 1), (3, "12 345 !?\n", "x", 1), (4, "–…", "x", 1), (5, "k", "x", 1), (5, "k", "x", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, language string, row int")
    found = add_languages(frame, languages).collect()
    assert [(r.language, r.language_share) for r in found if r.doc_id < 5] == [("und", 0.0)] * 4
    assert len({tuple(r)[:-1] for r in found if r.doc_id == 5}) == 1 and found[4].language in languages.names
    assert add_languages(frame.limit(0), languages).collect() == []
    none = learn_languages(frame.withColumn("lang", F.lit(None).cast("string")))
    assert {r.language for r in add_languages(frame, none).collect()} == {"und"}


def test_sequences_match_a_plain_version():
    texts = ["Ab, cd", None, "x", "", "é9é", "  a  ", "Ab, cd", "ABC" * 50, "...", "日本 x"]
    rows, buckets, counts = sequence_counts(pa.array(texts))
    found = {}
    for row, bucket, count in zip(rows.tolist(), buckets.tolist(), counts.tolist()):
        found.setdefault(row, {})[bucket] = count
    for row, text in enumerate(texts):
        text = b"  " + re.sub(rb"[^A-Za-z\x80-\xff]+", b" ", (text or "").encode()).lower().strip() + b" "
        sequences = Counter(text[i:i + 4] for i in range(len(text) - 3))
        assert sorted(found.get(row, {}).values()) == sorted(sequences.values())
    assert found[0] == found[6] and buckets.max() < BUCKETS


def test_estimate_matches_a_plain_version():
    rng = np.random.default_rng(2)
    chances, counts = rng.random((9, 3)), rng.integers(1, 5, 9).astype(float)
    starts, allowed = np.array([0, 4]), np.array([[1.0, 1, 1], [1, 0, 1]])
    shares, fit = proportions(chances, counts, starts, allowed)
    for text, part in enumerate([slice(0, 4), slice(4, 9)]):
        share = allowed[text] / allowed[text].sum()
        for _ in range(ROUNDS):
            total = np.zeros(3)
            for chance, n in zip(chances[part], counts[part]):
                total += n * share * chance / (share @ chance)
            share = total / counts[part].sum()
        assert np.allclose(share, shares[text])
        assert np.isclose(fit[text], sum(n * np.log(share @ chance) for chance, n in zip(chances[part], counts[part])))
