"""The whole pipeline on the smallest tables."""

from __future__ import annotations

import corpus_pipeline
from participa.llm.corpus import read_table


def test_stages_thin_out_and_pack_the_documents(spark, sf0001):
    docs = read_table(spark, sf0001, "documents")
    columns, sizes = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).persist()
        assert docs.columns == columns, name
        sizes.append(docs.count())
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] > sizes[0] // 2
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
