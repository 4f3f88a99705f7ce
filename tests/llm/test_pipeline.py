"""The steps from raw documents to token ids, on odd rows. All texts are made up for these tests."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, base int, copies int"
WORDS = "alpha beta gamma delta stone river cloud mountain paper window green light".split()


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices(WORDS, k=40)) for _ in range(30)]
    texts += [texts[0] + " end", None, "", "write to ann@example.com", "write to ann@example.com now or ring +1 (202) 555-0100"]
    rows = [(i, text, None, f"s{i % 2}" if i % 5 else None, 0, "mine", 7, 8) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, *rows[3:6]], SCHEMA)    # three rows stand twice


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    labels = [(i, i % 2, int(i % 6 == 0)) for i in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("name, step", corpus_pipeline.STAGES)
def test_steps_take_odd_and_no_rows(spark, docs, tables, name, step):
    out = step(spark, docs, tables)
    if name != "tokens":
        assert out.columns == docs.columns
        assert {(r.spans, r.base, r.copies) for r in out.collect()} == {("mine", 7, 8)}
    assert step(spark, docs.limit(0), tables).count() == 0


def test_repeated_rows_are_one_document(spark, docs, tables):
    once = docs.distinct()
    for step in (corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources):
        assert rows(step(spark, docs, tables)) == rows(step(spark, once, tables))
    kept = [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, tables).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and 30 not in kept


def test_redaction_changes_nothing_else(spark, docs, tables):
    found = {r.doc_id: r for r in corpus_pipeline.redact_personal_data(spark, docs, tables).collect()}
    assert found[33].text == "write to <EMAIL>" and found[33].n_chars == 16
    assert found[34].text == "write to <EMAIL> now or ring <PHONE>"
    assert found[31].text is None and found[1].text == docs.where("doc_id = 1").first().text
