"""Stages of the corpus pipeline on small and odd documents."""

import os
from collections import Counter

import corpus_pipeline as pipeline
import pytest

from txnrisk.llm.queries import EPOCHS

#: Columns of documents, further ones whose names the stages use themselves.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "kept boolean, epoch string, fingerprint string, key int, whole string, sequence_id string, label string"
)
REST = (None, "e", "f", 7, "w", "s", "l")
LONG = " ".join(f"word{i % 977}" for i in range(9_000))
needs_tokenizer = pytest.mark.skipif(
    not os.path.exists(os.path.join(os.environ.get("TOKENIZER_DIR", ""), pipeline.TOKENIZER)), reason="no tokenizer file"
)


def documents(spark, rows):
    return spark.createDataFrame([(i, t, lang, source, n, *REST) for i, t, lang, source, n in rows], SCHEMA)


ODD = [
    (1, None, None, None, None),
    (2, "", "en", "src0", 0),
    (3, LONG, "en", "src0", 1),
    (4, LONG, "en", "src1", 1),
    (5, LONG + " end", "en", "src1", 1),
    (6, "a text of its own about rivers and hills", "de", "src2", 9),
    (6, "a text of its own about rivers and hills", "de", "src2", 9),
    (None, "no id but words all the same", "en", "src0", 1),
]


@pytest.fixture
def folder(spark, tmp_path):
    """A tables folder with labels for none of the documents."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


@needs_tokenizer
@pytest.mark.parametrize("rows", [ODD, []], ids=["odd", "empty"])
def test_every_stage_takes_odd_documents(spark, folder, rows):
    docs = documents(spark, rows)
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == docs.columns
        # Only the mixture may repeat a document, once in each epoch.
        epochs = EPOCHS if stage is pipeline.target_mixture else 1
        given = Counter({row: n * epochs for row, n in Counter(map(tuple, docs.collect())).items()})
        assert not Counter(map(tuple, left.collect())) - given
    packed = pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == {r[0] for r in rows}


def test_one_of_each_group_of_copies_stays(spark, folder):
    docs = documents(spark, ODD)
    ids = lambda df: sorted((r.doc_id for r in df.collect()), key=str)
    exact = pipeline.distinct_texts(spark, docs, folder)
    assert ids(exact) == [2, 4, 5, 6, None]
    assert ids(pipeline.distinct_contents(spark, exact, folder)) == [2, 4, 6, None]


def test_copies_without_an_id_and_different_texts_of_one_id(spark, folder):
    # Made-up documents: copies that only their source tells apart, and one id for two texts.
    river, hill = "a text of its own about rivers", "other words on hills and valleys far away"
    rows = [(None, river, "en", s, 1) for s in ("src0", "src1", "src1")] + [(7, hill, "en", "src0", 1), (7, "unlike both", "en", "src0", 1)]
    docs = documents(spark, rows + [(None, hill, "en", "src0", 1)])
    for stage in (pipeline.distinct_texts, pipeline.distinct_contents):
        left = [(r.doc_id, r.text) for r in stage(spark, docs, folder).collect()]
        assert Counter(left) == Counter([(None, river), (7, hill), (7, "unlike both")])


@pytest.mark.parametrize("crawled", [0.08, 0.67], ids=["scarce", "hot"])
def test_mixture_meets_its_weights_whatever_the_supply(spark, folder, crawled):
    # Made-up documents of 100 tokens each; crawled ones should be a quarter of all tokens, and English two thirds of each part.
    n = 3000
    rows = [(i, f"{i:0400}", "en" if i % 3 else "de", "src0" if i < crawled * n else f"src{1 + i % 2}", 400) for i in range(n)]
    left = Counter((r.source == "src0", r.lang) for r in pipeline.target_mixture(spark, documents(spark, rows), folder).collect())
    target = {(True, "en"): 1 / 6, (True, "de"): 1 / 12, (False, "en"): 1 / 2, (False, "de"): 1 / 4}
    assert abs(sum(left.values()) - n) < 10
    assert all(abs(left[k] / n - share) < 0.01 for k, share in target.items())


@needs_tokenizer
def test_the_whole_pipeline_packs_what_its_stages_keep(spark, tiny_tables):
    placed = pipeline.run(spark, tiny_tables)
    assert placed.count() > 0
    assert placed.groupBy("sequence_id").sum("length").filter("`sum(length)` > 4096").isEmpty()
