"""The whole pipeline on made-up documents that share ids or have none."""

import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_rows():
    rnd = random.Random(3)
    words = {lang: ["".join(rnd.choices(letters, k=rnd.randint(2, 8))) for _ in range(90)] for lang, letters in (("en", "abcdefgh"), ("de", "nopqrstuü"))}
    prose = lambda lang, n=60: " ".join(rnd.choices(words[lang], k=n))
    rows = [(k, prose(lang), lang) for k, lang in enumerate(["en", "de"] * 40)]
    same, other, none, leak = prose("en"), prose("en"), prose("de"), prose("de", 30)
    odd = [(500, same, "en"), (501, same, "en"), (501, other, "en"), (None, none, "de"), (None, none, None), (None, prose("de"), "de")]
    odd += [(502, "Intro " + leak + " end", "de"), (502, prose("en"), None), (503, None, "en"), (504, "", None), (505, "12 34", "en")]
    return [(i, t, lang, "s", len(t or "")) for i, t, lang in rows + odd], leak


def run_stages(spark, rows, leak, folder):
    spark.createDataFrame([(1, leak), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for k, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
        kept.append(docs.collect())
    return kept


def test_stages_drop_copies_and_leaks_by_row(spark, tmp_path):
    rows, leak = made_up_rows()
    identified, once, cut, clean, packed = run_stages(spark, rows, leak, str(tmp_path))
    key = lambda r: (str(r[0]), r[1])
    real = [r for r in rows if r[0] not in (503, 504, 505)]
    assert sorted(map(key, identified)) == sorted(map(key, real))
    assert sorted(map(key, once)) == sorted({r[1]: key(r) for r in reversed(real)}.values())
    assert sorted(map(key, cut)) == sorted(map(key, once))
    assert sorted(map(key, clean)) == sorted(key(r) for r in once if leak not in r.text)
    assert sorted(str(r.doc_id) for r in packed) == sorted(str(r.doc_id) for r in clean)


def test_no_documents(spark, tmp_path):
    assert run_stages(spark, [], "nothing to find here", str(tmp_path)) == [[]] * 5
