"""The stages in order, on a small table with planted documents."""
import pytest

import corpus_pipeline
from snapfeed.llm.common import read_table


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    before = docs.count()
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        ids = {r.doc_id for r in kept.select("doc_id").collect()}
        assert ids <= {r.doc_id for r in docs.select("doc_id").collect()} and len(ids) > 0.5 * before
        docs = docs.where(docs.doc_id.isin(list(ids)))
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids


@pytest.mark.parametrize("labels", [[], [(-1, 1), (-2, 0)], [(i, 1) for i in range(40)]])
def test_documents_stay_without_labels_to_learn_from(spark, prose, tmp_dir, labels):
    docs = spark.createDataFrame([(i, prose(i)) for i in range(40)], "doc_id long, text string")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_dir}/labels.parquet")
    with pytest.warns(UserWarning, match="all documents are kept"):
        assert corpus_pipeline.drop_toxic(spark, docs, tmp_dir).count() == 40


def test_documents_stay_without_languages_to_learn_from(spark, prose, tmp_dir):
    docs = spark.createDataFrame([(i, prose(i), None) for i in range(40)], "doc_id long, text string, lang string")
    with pytest.warns(UserWarning, match="all documents are kept"):
        assert corpus_pipeline.drop_unknown_language(spark, docs, tmp_dir).count() == 40
