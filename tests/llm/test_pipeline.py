"""The corpus pipeline on odd documents and on a stored table."""

import corpus_pipeline


def test_stages_keep_the_columns(spark, docs, no_docs, small_tables):
    for table in (docs, no_docs):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, table, small_tables).columns == table.columns


def test_whole_pipeline(spark, small_tables):
    mix = corpus_pipeline.run(spark, small_tables)
    assert mix.columns == ["shard", "slot", "part", "source", "doc_id", "text"] and mix.count() > 0
