from tests.conftest import source

from codecensus.llm import jobs
from codecensus.llm.language_id import fit_language_model, language_of


def test_held_out_documents_get_their_language(spark):
    docs = jobs.table(spark, source("sf0.01"), "documents").select("doc_id", "lang")
    rows = jobs.predict_languages(spark, source("sf0.01")).join(docs, "doc_id").where("held_out").collect()
    assert len(rows) > 200
    assert sum(r["lang"] == r["lang_pred"] for r in rows) > 0.95 * len(rows)
    assert all(0 <= r["score"] <= 1 for r in rows)


def test_related_languages_are_told_apart_within_their_family(spark):
    texts = {"en": "the weather is nice and we walk", "de": "das wetter ist schön und wir gehen",
             "fr": "le temps est beau et nous marchons", "es": "el tiempo es bueno y nosotros andamos",
             "xx": "zqzq qzzq zzqq"}
    docs = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())] * 2,
                                 "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    assert model.families == [["de", "en"], ["es", "fr"], ["xx"]]
    found = docs.select("lang", language_of(model)("text").alias("found")).collect()
    assert all(r["lang"] == r["found"]["language"] for r in found)


def test_capitals_count_as_small_letters(spark):
    texts = {"en": "the weather is nice and we walk", "de": "das wetter ist schön und wir gehen",
             "fr": "le temps est beau et nous marchons", "es": "el tiempo es bueno y nosotros andamos"}
    learned = spark.createDataFrame([(i, t, lang) for i, (lang, t) in enumerate(texts.items())],
                                    "doc_id long, text string, lang string")
    capitals = spark.createDataFrame([(t.upper(), lang) for lang, t in texts.items()], "text string, lang string")
    found = capitals.select("lang", language_of(fit_language_model(learned))("text").alias("found")).collect()
    assert {r["lang"]: r["found"]["language"] for r in found} == {lang: lang for lang in texts}


def test_odd_texts(odd_documents, no_documents, spark):
    learned = spark.createDataFrame([(1, "only english text", "en"), (2, None, "en"), (3, "no language", None)],
                                    "doc_id long, text string, lang string")
    predict = language_of(fit_language_model(learned))
    found = {r["text"]: r["found"] for r in odd_documents.select("text", predict("text").alias("found")).collect()}
    for text in (None, "", " \n\t ", "!!! ???"):
        assert tuple(found[text]) == ("und", 0.0)
    assert found["one"]["language"] == "en"
    untaught = language_of(fit_language_model(no_documents))
    assert {r[0]["language"] for r in odd_documents.select(untaught("text")).collect()} == {"und"}
    assert no_documents.select(predict("text")).count() == 0
