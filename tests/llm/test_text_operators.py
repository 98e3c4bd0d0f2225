"""Text operators on small tables with odd rows; all texts are made up for the tests."""

import hashlib
import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from tidepool.llm import exact_dedup, language, licenses, mixing, quality, revisits, rules, sentencepieces, toxicity
from tidepool.llm.components import connected_components

ODD = [None, "", " \n\t\v", "Hello  world", "hello  WORLD", "É É é", "a\0b ▁x", "under the MIT license\nunder the mit-license", "long word " * 20000,
       "gnu genral public license version 3", None]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 9 else None, t, "en", None, "clash") for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string")


def test_exact_copies(docs):
    rows = {r.doc_id: r for r in exact_dedup.mark_duplicates(docs).collect()}
    assert len(rows) == len(ODD)
    assert (rows[3].keep_id, rows[3].group_size, rows[3].kept, rows[4].kept) == (4, 2, False, True)
    assert rows[0].keep_id == 10 and rows[1].group_size == 3
    assert rows[4].text_sha256 == hashlib.sha256(b"hello  world").hexdigest()
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(ODD) - 3


def test_copies_equal_a_plain_count_over_several_filters(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "FILTER_BITS", 1 << 14)  # four ranges
    # Made-up texts: one with a third of all rows, pairs that differ in case, and single ones.
    texts = {i: "Hot" if i % 3 == 0 else f"Pair {i // 7}" if i % 7 < 2 else f"single {i}" for i in range(4000)}
    docs = spark.createDataFrame([(i, t.upper() if i % 2 else t) for i, t in texts.items()], "doc_id long, text string")
    sizes, last = Counter(texts.values()), {t: i for i, t in texts.items()}
    rows = exact_dedup.mark_duplicates(docs).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows} == {i: (last[t], sizes[t], last[t] == i) for i, t in texts.items()}
    assert len(rows) == len(texts)
    assert sorted(r.doc_id for r in exact_dedup.drop_duplicates(docs).collect()) == sorted(last.values())


def test_only_rows_that_may_be_copies_are_marked(spark):
    digests = spark.range(50_000).select(exact_dedup.text_digest(F.col("id").cast("string").cast("binary")).alias("digest"))
    assert exact_dedup._with_repeated(digests, 50_000).where("repeated").count() < 500
    assert exact_dedup._with_repeated(digests.unionAll(digests), 100_000).where("not repeated").count() == 0


def test_pieces_equal_those_of_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sentencepieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = {i: t or "" for i, t in enumerate(ODD) if i != 9}
    for row in sentencepieces.encode_texts(docs, path).where("doc_id is not null").collect():
        text = texts[row.doc_id]
        assert row.ids == library.encode(text)
        assert not row.ids or row.ends[-1] == len(text.encode())


def test_license_phrases_and_misspelt_notices(docs):
    rows = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert (rows[7].n_base, rows[7].first_word, rows[7].last_word, rows[7].base_labels) == (2, 0, 4, "mit")
    assert rows[None].labels == "gpl-3" and rows[None].base_labels == ""
    assert rows[0].n_words == 0 and rows[0].first_word is None


def test_words_that_decide_a_license_allow_no_edit():
    patterns = [licenses._Pattern(*notice) for notice in licenses.FUZZY_NOTICES]
    labels = lambda text: [n.label for n in licenses.find_notices(b" %s " % b" ".join(licenses.words_of(text)), patterns)]
    for text in (b"Apache License, Version 1", b"Apache License, Version 1.2", b"GNU General Public License version 1",
                 b"licensed under cc by nd", b"under the bit license"):
        assert labels(text) == []
    assert labels(b"Apach License version 2; apache licence, version 2.0") == ["apache-2"]
    assert labels(b"GNU General Publik License, version 2. Creative Commons Attribution Share-Alike") == ["cc-by-sa", "gpl-2"]


def test_every_letter_has_its_own_vector():
    letters = language.letter_vectors(np.array([ord(c) for c in "\0aeo\u00f6\u00e9\u00f1\u00e4\u4e2d\u6587"])).astype(int)
    alike = letters @ letters.T / language.DIMENSIONS - np.eye(len(letters))
    assert np.abs(alike).max() < 0.25
    assert language.text_vector("1, 2") is None and not np.allclose(language.text_vector("\u00f6"), language.text_vector("\u00e9"))


def test_languages_of_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    known = spark.read.parquet(f"{base}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    rows = language.document_languages(spark, base).where("held_out").join(known, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) >= 0.95


def test_counts_of_the_quality_rules(docs):
    rows = {r.doc_id: r for r in rules.apply_rules(docs, None).collect()}
    assert (rows[8].n_words, rows[8].n_repeat_words, rows[8].kept) == (40000, 40000, False)
    assert (rows[5].n_words, rows[5].word_chars) == (3, 3) and rows[0].base_failed


def test_untrained_models_give_defined_scores(docs):
    assert {r.score for r in quality.score_quality(docs, None).collect()} == {0.5}
    assert {r.score for r in toxicity.score_toxicity(docs, None).collect()} == {0.0}
    assert toxicity.without_toxic(docs, None).count() == len(ODD)
    assert {r.lang_pred for r in language.predict_languages(docs, [], np.empty((0, 1))).collect()} == {"und"}


def test_models_on_held_out_documents(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    labels = spark.read.parquet(f"{base}/labels.parquet")
    for found, label, least in ((quality.document_quality(spark, base), "quality", 0.9), (toxicity.document_toxicity(spark, base), "toxic", 0.9)):
        rows = found.where("held_out").join(labels, "doc_id").select("predicted", label).collect()
        assert np.mean([r[0] == r[1] for r in rows]) >= least


def test_toxicity_learns_from_text_that_no_label_covers(spark, work_dir):
    # Made-up texts: "grim" stands in toxic texts and in harmless ones of a kind that has no labels.
    kinds = ["grim hateful words", "calm garden words", "grim winter weather"]
    docs = spark.range(2000).selectExpr("id AS doc_id", "CASE WHEN id % 10 = 0 THEN 0 WHEN id % 10 < 5 THEN 1 ELSE 2 END AS kind")
    docs = docs.withColumn("text", F.element_at(F.array(*map(F.lit, kinds)), F.col("kind") + 1))
    docs.write.parquet(f"{work_dir}/documents.parquet")
    docs.where("kind < 2").selectExpr("doc_id", "IF(kind = 0, 1, 0) AS toxic").write.parquet(f"{work_dir}/labels.parquet")
    scores = toxicity.learn_toxicity(spark, work_dir, 0.1).scores([k.encode() for k in kinds])
    assert list(scores >= toxicity.THRESHOLD) == [True, False, False]


def test_raked_weights_meet_their_targets(spark):
    tokens = np.random.default_rng(1).integers(1, 1000, (4, 3, 2))
    targets = {"source": [.1, .2, .3, .4], "lang": [.5, .3, .2], "topic": [.6, .4]}
    cells = spark.createDataFrame([(*map(str, at), int(n)) for at, n in np.ndenumerate(tokens)], "source string, lang string, topic string, tokens long")
    wanted = 0.5 * float(tokens.sum())
    factors = mixing.rake(cells, {d: {str(i): share for i, share in enumerate(t)} for d, t in targets.items()}, wanted)
    found = [{int(r[0]): r.factor for r in factors[d].collect()} for d in mixing.DIMENSIONS]
    weights = np.array([n * found[0][s] * found[1][l] * found[2][t] / wanted for (s, l, t), n in np.ndenumerate(tokens)]).reshape(tokens.shape)
    assert np.isclose(weights.sum(), 1)
    for axis, target in enumerate(targets.values()):
        assert np.allclose(weights.sum(axis=tuple(a for a in range(3) if a != axis)), target, atol=1e-6)


def test_every_small_source_has_its_own_target(spark):
    # Made-up texts: one source with half the tokens beside 1,200 small ones, some twice as large as others.
    docs = spark.range(3600).selectExpr("id AS doc_id", "'one two three' AS text", "'en' AS lang",
                                        "IF(id < 1800, 'large', concat('s', IF(id < 3000, id - 1800, (id - 3000) * 2))) AS source")
    rows = mixing.with_probabilities(docs).collect()
    smoothed = {v: n ** mixing.SMOOTHING for v, n in shares_of(rows, "source", lambda r: 1).items()}
    assert len(smoothed) == 1201
    expected = shares_of(rows, "source", lambda r: r.expected_copies)
    assert expected == pytest.approx({v: n / sum(smoothed.values()) for v, n in smoothed.items()}, rel=1e-6)


def shares_of(rows, dimension, weight):
    sums = Counter()
    for row in rows:
        sums[row[dimension] or ""] += row["tokens"] * weight(row)
    return {value: n / sum(sums.values()) for value, n in sums.items()}


def test_expected_shares_of_the_sample_meet_every_target(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    rows = mixing.with_probabilities(docs).collect()
    for dimension in mixing.DIMENSIONS:
        smoothed = {v: n ** mixing.SMOOTHING for v, n in shares_of(rows, dimension, lambda r: 1).items()}
        expected = shares_of(rows, dimension, lambda r: r.expected_copies)
        assert expected == pytest.approx({v: n / sum(smoothed.values()) for v, n in smoothed.items()}, abs=1e-6)
    tokens = sum(r.tokens for r in rows)
    assert sum(r.tokens * r.expected_copies for r in rows) == pytest.approx(mixing.KEEP_TOKENS * tokens)
    assert all(abs(r.copies - r.expected_copies) < 1 for r in rows)
    wanted = {"es": 0.6, "en": 0.4, "fr": 0.0, "de": 0.0}
    rows = mixing.with_probabilities(docs, {"lang": wanted}).collect()
    assert shares_of(rows, "lang", lambda r: r.expected_copies) == pytest.approx(wanted, abs=1e-6)
    assert mixing.sample_documents(docs, {"lang": wanted}).count() == sum(r.copies for r in rows)


def test_mixing_keeps_columns_and_wordless_texts(docs):
    assert mixing.with_probabilities(docs).count() == len(ODD)
    kept = mixing.sample_documents(docs)
    assert kept.columns == docs.columns and {0, 1, 2, 10} <= {r.doc_id for r in kept.collect()}
    assert mixing.sample_documents(docs.limit(0)).count() == 0


def test_cells_measure_each_text_once(docs, monkeypatch):
    plans, store = [], mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, label, *by: plans.append((label, df._jdf.queryExecution().optimizedPlan().toString())) or store(df, label, *by))
    mixing.sample_documents(docs)
    assert [plan.count("ArrowEvalPython") for label, plan in plans if label == "mix-cells"] == [1]


def test_revisits_take_the_latest_earlier_response(spark):
    rows = [(1, "response", "http://www.A.com/x/", 1, 200, 'ETag: "a"\r\nContent-Type: text/html\r\nAge: 1'),
            (2, "response", "https://a.com/x#top", 3, 200, 'ETag: "b"'), (3, "response", "a.com/x", 4, 404, 'ETag: "c"'),
            (4, "revisit", "a.com/x", 2, 304, 'etag: W/"a"\r\nContent-Type: none\r\nAge: 2\r\nbroken'),
            (5, "revisit", "a.com/x", 5, 304, 'ETag: "a"'), (6, "revisit", "a.com/x", 5, 304, None),
            (7, "revisit", "b.com", 5, 304, None), (8, "revisit", None, None, None, None), (9, "revisit", "a.com/x", 3, 304, 'ETag: "b"')]
    records = spark.createDataFrame(rows, "record_id long, type string, url string, s long, status int, headers string").selectExpr(
        "*", "timestamp_seconds(s) fetched_at")
    found = {r.record_id: r for r in revisits.resolve_revisits(records).collect()}
    assert {i: (r.outcome, r.response_id) for i, r in found.items()} == {
        4: ("resolved", 1), 5: ("mismatch", None), 6: ("unchecked", None), 7: ("missing", None), 8: ("missing", None), 9: ("resolved", 2)}
    assert found[4].headers == {"etag": 'W/"a"', "content-type": "text/html", "age": "2"}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 21)}, **{i: 100 for i in range(101, 130)}}
