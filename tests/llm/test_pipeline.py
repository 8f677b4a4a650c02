"""Stages of the corpus pipeline on odd rows."""

from __future__ import annotations

import corpus_pipeline


def test_one_document_of_each_group_of_copies_stays(spark, odd_docs, no_docs):
    got = corpus_pipeline.drop_near_duplicates(spark, odd_docs, "")
    assert got.columns == odd_docs.columns
    # Null, empty and blank texts are copies of each other, and so are the two long ones; repeated rows stay.
    assert sorted(r.doc_id for r in got.collect()) == [1, 4, 5, 6, 8, 8, 9]
    assert corpus_pipeline.drop_near_duplicates(spark, no_docs, "").count() == 0
