import corpus_pipeline
from tests.conftest import source

from codecensus.llm import jobs


def test_documents_become_token_ids(spark):
    folder = source("sf0.01")
    docs = jobs.table(spark, folder, "documents")
    labels = jobs.table(spark, folder, "labels")
    kept = corpus_pipeline.run(spark, folder)
    rows = {r["doc_id"]: r for r in kept.collect()}
    assert 0.6 * docs.count() < len(rows) < 0.9 * docs.count()
    assert all(r["intact"] and len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows.values())
    junk = {r["doc_id"] for r in labels.where("quality = 0").collect()}
    assert len(junk & rows.keys()) < 0.1 * len(junk)


def test_every_stage_bears_odd_rows(spark, odd_documents, no_documents):
    """The labels and items come from a given folder, the documents are made up."""
    for name, stage in corpus_pipeline.STAGES:
        for docs in (odd_documents, no_documents):
            found = stage(spark, docs, source("sf0.001"))
            assert found.count() <= docs.count(), name
            assert name == "token_ids" or found.columns == docs.columns
