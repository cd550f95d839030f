"""The stages from raw documents to shards, on made-up texts."""

import random

import corpus_pipeline


def test_clean_documents_stay_and_the_others_go(spark, scratch_dir):
    rng = random.Random(4)
    words = {"en": "the of and river winter stone market letter garden window travel answer bridge morning".split(),
             "de": "der die und fluss winter stein markt brief garten fenster reise antwort strasse morgen".split()}
    text = lambda lang: " ".join(rng.choice(words[lang]) + rng.choice(["", "", "s", "en"]) for _ in range(60))
    docs = [(i, text(lang), lang, "news" if i % 3 else "web") for i, lang in enumerate(["en", "de"] * 60)]
    question = " ".join(f"benchmark{i}" for i in range(12))
    copy, leaked, no_letters, no_text = range(1000, 1004)
    docs += [(copy, docs[5][1], "de", "web"), (leaked, f"{docs[6][1]} {question} {text('en')}", "en", "web"),
             (no_letters, "12 34 !", None, "web"), (no_text, None, None, None)]
    columns = "doc_id long, text string, lang string, source string"
    spark.createDataFrame([(*doc, doc[0] * 2) for doc in docs], columns + ", `row.key` long").write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", question)], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    result = corpus_pipeline.run(spark, scratch_dir).collect()
    kept = {row.doc_id for row in result}
    assert not kept & {leaked, no_letters, no_text}
    assert len(kept & {5, copy}) <= 1
    assert all(row["row.key"] == 2 * row.doc_id and row.text == dict((doc[0], doc[1]) for doc in docs)[row.doc_id] for row in result)
    # the mix may leave out documents of a source that holds more than its share, never most of them
    assert len(kept) > 60
