"""The stages of the corpus pipeline, one by one and together."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from sonicat.llm.contamination import find_contamination
from sonicat.llm.jaccard_join import similar_documents
from sonicat.llm.quality import fit_quality, grades_from_labels, score_quality
from sonicat.sources.tables import Catalogue


def ids(rows):
    return sorted(r.doc_id for r in rows.select("doc_id").collect())


def test_each_stage_keeps_what_its_operator_says(spark, sf001):
    tables = Catalogue(spark, sf001)
    docs = tables.table("documents").selectExpr("*", "1 AS excluded", "2 AS found", "doc_id AS component_id")
    model = fit_quality(docs, grades_from_labels(tables.table("labels")))
    good = corpus_pipeline.keep_good(spark, docs, sf001)
    assert ids(good) == ids(score_quality(docs, model).filter("selected")) and good.columns == docs.columns
    single = corpus_pipeline.keep_one_of_each(spark, docs, sf001)
    assert ids(single) == ids(similar_documents(docs).filter("doc_id = component_id")) and single.columns == docs.columns
    clean = corpus_pipeline.keep_uncontaminated(spark, docs, sf001)
    assert ids(clean) == ids(find_contamination(docs, tables.table("benchmark")).filter("NOT contaminated"))
    assert 0 < clean.count() < docs.count() and clean.columns == docs.columns


def test_whole_run(spark, sf001, odd):
    for source in (sf001, odd):
        got = corpus_pipeline.run(spark, source)
        assert got.columns == ["doc_id", "n_tokens", "ids"]
        kept = {r.doc_id for r in got.select("doc_id").collect()}
        documents = Catalogue(spark, source).table("documents")
        assert 0 < len(kept) == got.count() < documents.count()
        assert documents.filter(F.col("doc_id").isin(list(kept))).count() == len(kept)
