"""The pipeline's stages on made-up rows with clashing columns, and as a whole."""

from corpus_pipeline import STAGES, near_dedup, quality_rules, run, source_mixing

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id string, _source string, mix_position long, document string, docs string, place string"


def _docs(spark, repeat=4):
    def text(i):
        return " ".join(f"{word}{(i * 7 + at) % 90}" for at in range(20 * repeat) for word in ("alpha", "beta"))

    rows = [(i, text(i), "en", f"s{i % 2}", 9, "a", "b", 5, "c", "d", "e") for i in range(12)]
    rows += [(20, text(3), "en", "s1", 9, *rows[0][5:]), (None, text(5), None, None, None, *rows[0][5:])]
    rows += [(4, "another text of the same id", "en", "s0", 9, *rows[0][5:]), (30, None, "en", "s0", 0, *rows[0][5:])]
    return spark.createDataFrame(rows, COLUMNS)


def test_stages_keep_clashing_columns(spark):
    docs = _docs(spark)
    passed = quality_rules(spark, docs, "")
    assert passed.columns == docs.columns
    assert {r["doc_id"] for r in passed.collect()} == {*range(12), 20, None}
    single = near_dedup(spark, docs, "")
    assert single.columns == docs.columns
    rows = single.collect()
    assert sorted(r["doc_id"] for r in rows if r["doc_id"] is not None) == [*range(12), 30]
    assert [r["text"] for r in rows if r["doc_id"] == 4] == [min(r["text"] for r in docs.where("doc_id = 4").collect())]
    mixed = source_mixing(spark, docs.where("doc_id is null or doc_id <> 4"), "").collect()
    assert len(mixed) == 14
    assert {r["mix_position"] for r in mixed} != {5}


def test_run_over_a_folder(spark, scratch):
    docs = _docs(spark).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch}/documents.parquet")
    packed = run(spark, scratch)
    assert {r["doc_id"] for r in packed.select("doc_id").distinct().collect()} == {*range(12), None}
    assert [name for name, _ in STAGES] == ["quality rules", "language id", "near-duplicates", "source mixing", "packing"]
