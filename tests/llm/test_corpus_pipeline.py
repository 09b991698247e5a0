"""The corpus pipeline's own choices, on stored documents."""

import corpus_pipeline


def test_one_document_of_each_group_of_near_copies_is_left(spark, tmp_path):
    """Made-up texts whose ids are missing, repeated, or shared by different texts."""
    one, two, three, four = (" ".join(f"{name}{i}" for i in range(60)) for name in ("rain", "tree", "lamp", "door"))
    rows = [(3, one), (3, one), (3, one + " more"), (None, two), (None, two), (1, three), (3, three), (None, three), (3, four), (None, None), (None, None)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(path)
    left = [(r.doc_id, (r.text or "")[:4]) for r in corpus_pipeline.drop_near_copies(spark, spark.read.parquet(path), "").collect()]
    assert sorted(left, key=str) == sorted([(3, "rain"), (None, "tree"), (1, "lamp"), (3, "door"), (None, ""), (None, "")], key=str)
