"""Tests for the corpus pipeline. All insults, addresses and benchmark questions are synthetic."""

import corpus_pipeline
from mediatally.session import materialize
from mediatally.sources.tables import read_table, table_path
from tests.llm.corpora import random_text, with_clashing_columns

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


def write_tables(spark, data_dir, **rows_by_table):
    for name, schema in SCHEMAS.items():
        df = with_clashing_columns(
            spark.createDataFrame(rows_by_table.get(name, []), schema),
            "kept",
            "toxicity",
            "lot",
        )
        df.write.parquet(table_path(data_dir, name))


def test_each_stage_applies_its_transformation(spark, tmp_path):
    data_dir = str(tmp_path)
    question = random_text(-1, 30)
    words_by_id = {
        doc_id: random_text(doc_id + 10, 80, 400) + ["blorf", "blorf"] * (doc_id < 20)
        for doc_id in range(100)
    }
    words_by_id |= {
        100: ["blorf", "blorf"],
        101: words_by_id[50],
        102: [*words_by_id[50], "more"],
        103: [*random_text(2, 50_000), *question],
    }
    texts = {doc_id: " ".join(words) for doc_id, words in words_by_id.items()}
    texts |= {104: "ask ann@example.org", 105: None, 106: "", None: "x"}
    rows = [
        (doc_id, text, None, "web" if doc_id and doc_id % 10 else None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_tables(
        spark,
        data_dir,
        documents=rows + rows[99:],
        labels=[
            (doc_id, None if doc_id % 9 else 1, int(doc_id < 20))
            for doc_id in range(100)
        ],
        benchmark=[(0, " ".join(question)), (None, None)],
    )
    docs_df, dropped_ids = read_table(spark, data_dir, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert dropped_ids == [{*range(20), 100}, {101, 102}, {103}, set()]
    changed_rows = [
        (row.text, row.n_chars)
        for row in docs_df.collect()
        if row.text != texts[row.doc_id]
    ]
    assert changed_rows == [("ask <EMAIL>", 11)] * 2
    assert corpus_pipeline.redact(spark, docs_df.select("text"), data_dir).columns == [
        "text"
    ]

    mixed_df = corpus_pipeline.run(spark, data_dir)
    assert (
        mixed_df.select("doc_id", "text")
        .subtract(docs_df.select("doc_id", "text"))
        .isEmpty()
    )
    assert (
        mixed_df.filter("source IS NULL").count()
        > 3 * docs_df.filter("source IS NULL").count()
    )
    assert (
        mixed_df.filter("source = 'web'").count()
        < docs_df.filter("source = 'web'").count()
    )


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
