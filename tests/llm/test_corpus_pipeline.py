"""The pipeline's stages on small made-up documents, with repeated rows and ids."""

import corpus_pipeline as pipeline

ITEM = "Yesterday morning Anna bought 12 apples and gave 12 pears to her brother Tom at noon"
LONG = " ".join(f"word{i}" for i in range(80))
ROWS = [
    (1, "A plain text", "x"), (1, "A plain text", "x"), (5, "A plain  text", "y"), (5, "Another text", "y"),
    (7, "A third text", None), (None, "No id", None), (None, "No id", None), (8, None, "x"), (9, "", "x"),
    (10, LONG, "x"), (10, LONG + " more", "x"), (11, LONG + " and more", "x"), (12, f"Quiz: {ITEM}", "x"),
    (12, "Not a quiz at all", "x"), (13, "you vile idiot, get lost", "x"), (13, "A kind text", "x"),
]
SCHEMA = "doc_id long, text string, source string"


def tables(spark, path):
    labels = [(i, int(i % 2 == 0)) for i in range(100, 300)]
    toxic = [(i, "you vile idiot, get lost" if t else f"a quiet walk in park {i}", "z") for i, t in labels]
    spark.createDataFrame(ROWS + toxic, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_text_survives_once(spark, tmp_path):
    root = tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = []
    for number, (_, stage) in enumerate(pipeline.STAGES[:-1]):
        out = stage(spark, docs, root)
        assert out.columns == docs.columns
        out.write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
        kept.append([r for r in map(tuple, docs.collect()) if (r[0] or 0) < 100])
    toxic, exact, near, leaks = kept
    assert len(toxic) == len(ROWS) - 1 and (13, "A kind text", "x") in toxic
    texts = lambda rows: sorted(" ".join((t or "").split()) for _, t, _ in rows)
    assert texts(exact) == sorted({" ".join((t or "").split()) for _, t, _ in toxic})
    assert len(near) == len(exact) - 2 and sum(t.startswith("word0") for t in texts(near)) == 1
    assert [r for r in near if r not in leaks] == [ROWS[12]] and len(leaks) == len(near) - 1


def test_frames_that_were_not_read_from_files(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a", "x"), (1, "b", "x"), (1, "a", "x"), (2, "c", None)], SCHEMA)
    out = pipeline.drop_exact_copies(spark, docs, str(tmp_path))
    assert sorted(r["text"] for r in out.collect()) == ["a", "b", "c"]


def test_the_whole_pipeline_packs_what_is_left(spark, tmp_path):
    out = pipeline.run(spark, tables(spark, str(tmp_path))).collect()
    ids = {r["doc_id"] for r in out}
    assert {5, 7, None} <= ids and 13 in ids and max(r["length"] for r in out) <= 1024
