"""Samples for fitting classifiers keep to their size, however often a text repeats."""

from txnrisk.llm import language
from txnrisk.llm.language import identify_languages
from txnrisk.llm.samples import labelled_sample


def test_sample_has_about_the_size_asked_for_and_no_text_twice(spark):
    # Made-up rows: 4000 texts of one label, and as many copies of a single text.
    texts = spark.range(4000).selectExpr("'a' as label", "concat('text ', id) as text")
    copies = spark.range(4000).selectExpr("'a' as label", "'copied' as text")
    few = spark.createDataFrame([("b", "one"), ("b", "two"), ("b", None), (None, "three"), ("b", "x" * 99)], "label string, text string")
    rows = labelled_sample(texts.union(copies).union(few), per_label=400, max_chars=50).collect()
    taken = [x.text for x in rows if x.label == "a"]
    assert 300 < len(taken) < 500
    assert len(set(taken)) == len(taken)
    long = " ".join(["x" * 11] * 4)
    assert sorted(x.text for x in rows if x.label != "a") == ["one", "two", long]


def test_sample_of_nothing_is_empty(spark):
    assert labelled_sample(spark.createDataFrame([], "label string, text string"), 10, 10).isEmpty()


def test_a_language_with_only_long_texts_is_learned(spark):
    # Made-up texts: short ones in one language, whole books in the other.
    short, book = "the river and the hills of this land", "der fluss und die berge in diesem land " * 1000
    rows = [(i, f"{short} {i}", "en") for i in range(30)] + [(100 + i, f"{book} {i}", "de") for i in range(30)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(r.lang_pred == ("en" if r.doc_id < 100 else "de") for r in found)


def test_many_languages_share_one_sample(spark, monkeypatch):
    rows = spark.range(800).selectExpr("concat('text ', id) as text", "concat('l', id % 40) as label")
    taken = []
    whole = language.labelled_sample
    monkeypatch.setattr(language, "SAMPLE_TEXTS", 200)
    monkeypatch.setattr(language, "labelled_sample", lambda *x: taken.append(x[1]) or whole(*x))
    language.fit_languages(rows)
    assert taken == [5]
