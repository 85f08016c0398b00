"""Every stage of the corpus pipeline on a small corpus. The documents are made up for the test."""

import random

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {"en": "the of and river stone green walk house bright morning under window garden slow",
         "fr": "le les des rivière pierre verte marche maison claire matin sous fenêtre jardin lente"}


def prose(seed, lang="en", n=60):
    chance = random.Random(seed)
    return " ".join(chance.choice(WORDS[lang].split()) for _ in range(n)) + "."


def table(spark, texts):
    """Documents without and with an id, from (doc_id, lang, text)."""
    return spark.createDataFrame([(k, text, lang, "s", len(text or "")) for k, lang, text in texts],
                                 SCHEMA)


def kept(df):
    assert df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    return sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in df.collect())


def test_language_stage(spark, workdir):
    docs = table(spark, [(k, lang, prose(k, lang)) for k in range(40) for lang in [["en", "fr"][k % 2]]]
                 + [(None, None, prose(99, "fr")), (50, "en", "12 34"), (51, None, "")])
    got = kept(pipeline.keep_known_languages(spark, docs, workdir))
    assert [k for none, k, _ in got if not none] == list(range(40)) and got[-1][2] == prose(99, "fr")
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert pipeline.keep_known_languages(spark, unlabelled, workdir).count() == 43


def test_near_duplicate_stage(spark, workdir):
    docs = table(spark, [(1, "en", prose(1)), (2, "en", prose(1)), (3, "en", prose(1) + " end"),
                         (4, "en", prose(4)), (4, "en", prose(4)), (None, "en", prose(5)),
                         (None, "en", prose(5)), (None, "en", prose(1))])
    got = kept(pipeline.keep_one_of_similar(spark, docs, workdir))
    assert got == [(False, 1, prose(1)), (False, 4, prose(4)), (True, 0, prose(5))]


def test_benchmark_stage(spark, workdir):
    item = prose(7, n=30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    docs = table(spark, [(1, "en", prose(1)), (2, "en", f"{prose(2)} {item} {prose(3)}"),
                         (None, "en", f"{prose(8)} {item}"), (None, "en", prose(9))])
    assert kept(pipeline.drop_benchmark_passages(spark, docs, workdir)) == [
        (False, 1, prose(1)), (True, 0, prose(9))]


def test_personal_data_stage(spark, workdir):
    docs = table(spark, [(1, "en", "write to ann@mail.example.com now"), (None, "en", "at 10.0.0.1"),
                         (2, "en", "nothing")])
    rows = pipeline.hide_personal_data(spark, docs, workdir)
    assert kept(rows) == [(False, 1, "write to [email] now"), (False, 2, "nothing"),
                          (True, 0, "at [ip]")]
    assert rows.where("n_chars <> length(text)").count() == 0


def test_whole_pipeline(spark, workdir):
    texts = [(k, ["en", "fr"][k % 2], prose(k, ["en", "fr"][k % 2])) for k in range(30)]
    table(spark, [*texts, (40, "en", texts[0][2]), (None, "en", f"{prose(41)} ann@mail.example.com")]
          ).write.parquet(f"{workdir}/documents.parquet")
    spark.createDataFrame([(1, prose(77, n=30))], "item_id long, text string").write.parquet(
        f"{workdir}/benchmark.parquet")
    rows = pipeline.run(spark, workdir).collect()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == list(range(30))
    assert all(r["restored"] and r["n_pieces"] == len(r["pieces"]) > 0 for r in rows)
    assert [r["text"] for r in rows if r["doc_id"] is None] == [f"{prose(41)} [email]"]
