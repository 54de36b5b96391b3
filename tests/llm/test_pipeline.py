import corpus_pipeline


def test_stages_keep_clean_documents_and_columns(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").limit(300)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.Staging(spark, "stage").keep(stage(spark, docs, mid_dir))
        assert docs.columns == columns, name
    after = docs.count()
    assert 0.6 * before < after < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, mid_dir)
    assert packed.select("doc_id").distinct().count() == after


def test_near_duplicates_with_missing_and_repeated_ids(spark):
    """Texts made up for the test."""
    a, b, c, d = (" ".join(f"{name}{i}" for i in range(100)) for name in "abcd")
    rows = [(3, a), (5, a), (5, b), (7, c), (7, c), (None, d), (None, d + " more"), (8, ""), (8, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [tuple(row) for row in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(row for row in left if row[0]) == [(3, a), (5, b), (7, c), (8, ""), (8, "")]
    assert len([row for row in left if row[0] is None]) == 1
