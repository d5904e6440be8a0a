"""What the stages from raw documents to sequences remove, and what they keep."""

import corpus_pipeline
from servicebay.workspace import new_output_dir


def test_copies_from_80_percent_similarity_are_dropped(spark):
    rows = []
    for k in range(40):
        words = [f"d{k}_{i}" for i in range(204)]
        # 180 and 175 of the 200 runs of five words stay: similarities of 81.8 % and 77.8 %
        rows += [(10 * k, " ".join(words)), (10 * k + 1, " ".join([*words[:184], *(f"x{k}_{i}" for i in range(20))])),
                 (10 * k + 2, " ".join([*(f"y{k}_{i}" for i in range(25)), *words[25:]]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = {r.doc_id for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()}
    assert kept == {10 * k + i for k in range(40) for i in (0, 2)}


def test_one_copy_of_a_repeated_long_row_stays(spark):
    text = " ".join(f"w{i}" for i in range(300))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[::-1]), (None, text[::-1])], "doc_id long, text string")
    folder = new_output_dir(spark, "stages")
    corpus_pipeline.near_duplicates(spark, docs, "").write.parquet(f"{folder}/0")
    left = corpus_pipeline.repeated_passages(spark, spark.read.parquet(f"{folder}/0"), "").collect()
    assert sorted((tuple(r) for r in left), key=str) == [(1, text), (None, text[::-1])]


def test_repeated_passages_of_over_50_words_go(spark):
    word = lambda k, i: f"{k}{chr(97 + i % 26)}{i}"
    own = lambda k: " ".join(word(k, i) for i in range(70))
    long, short = (" ".join(word(c, i) for i in range(n)) for c, n in (("p", 51), ("q", 50)))
    docs = spark.createDataFrame([(k, f" {own(k)}\n{long}  {own(k + 10)} {short} {own(k + 20)}") for k in range(3)]
                                 + [(3, f"\n{long} "), (None, None)], "doc_id long, text string")
    assert len(long) < 400
    left = {r.doc_id: r.text for r in corpus_pipeline.repeated_passages(spark, docs, "").collect()}
    assert left == {k: f" {own(k)}\n{own(k + 10)} {short} {own(k + 20)}" for k in range(3)} | {None: ""}


def test_other_columns_stay_as_they_are(spark):
    text = " ".join(f"w{i}" for i in range(300))
    schema = "doc_id long, text string, _row string, cut string, _spans int, _likely string, word int, Held int, row int"
    docs = spark.createDataFrame([(k, text if k < 2 else f"text {k}", f"r{k}", f"c{k}", k, None, k, k, k) for k in range(4)], schema)
    for stage, left in ((corpus_pipeline.near_duplicates, {0, 2, 3}), (corpus_pipeline.repeated_passages, {2, 3})):
        got = stage(spark, docs, "")
        assert got.columns == docs.columns
        assert {tuple(r) for r in got.collect()} == {tuple(r) for r in docs.collect() if r.doc_id in left}
