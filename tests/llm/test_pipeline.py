"""The stages of the corpus pipeline, one after the other, on documents made up for these tests."""

import random

from pyspark.sql import functions as F

from courtside.workspace import new_location

# two columns named like those that the stages add themselves
DOCS = "doc_id long, text string, lang string, source string, n_chars long, _language string, kept boolean"


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choice("aeinorst") for _ in range(r.randint(2, 7))) for _ in range(n))


def written(spark, rows):
    folder = new_location(spark, "documents")
    table = [(i, t, "xx", "made up", None if t is None else len(t), "clash", True) for i, t in rows]
    spark.createDataFrame(table, DOCS).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_each_stage_drops_or_changes_only_what_it_should(spark):
    from corpus_pipeline import STAGES

    first, shared = prose(1, 300), prose(2, 70)
    near = first.split()
    near[150] = "changed"
    holder = f"{prose(3, 80)} {shared} {prose(4, 90)}"
    rows = [
        (0, first), (1, " ".join(near)), (2, first), (3, holder), (3, holder), (4, f"{prose(5, 60)} {shared} {prose(6, 40)}"),
        (5, None), (6, ""), (7, "12 34 !"), (8, "one"), (9, "one"), (10, f"write to some.one@mail.example.com {prose(7, 60)}"),
        (11, prose(8, 30_000)), (12, prose(9, 100)), (12, prose(10, 100)), (None, prose(11, 100)),
    ]
    folder = written(spark, rows)
    docs, ends = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in STAGES:
        out = new_location(spark, "stage")
        stage(spark, docs, folder).write.parquet(out)
        if name != "packing":
            assert spark.read.parquet(out).columns == docs.columns
        docs = spark.read.parquet(out)
        ends[name] = docs

    def texts(name):
        return sorted(((-1 if r.doc_id is None else r.doc_id), r.text) for r in ends[name].collect())

    known = sorted((-1 if i is None else i, t) for i, t in rows if i not in (5, 6, 7))
    assert texts("language") == known
    single = sorted({(i, t) for i, t in known if i not in (1, 2, 9)})
    assert texts("near duplicates") == single
    cut = [(i, t if i != 4 else f"{prose(5, 60)} {prose(6, 40)}") for i, t in single]
    assert [(i, t.split()) for i, t in texts("repeated passages")] == [(i, t.split()) for i, t in cut]
    covered = texts("personal data")
    assert [i for i, _ in covered] == [i for i, _ in single]
    assert "[email]" in dict(covered)[10] and "example.com" not in dict(covered)[10]
    last = ends["personal data"]
    assert last.where(~F.col("n_chars").eqNullSafe(F.length("text"))).isEmpty()
    assert last.where("_language = 'clash' AND kept").count() == len(single)
    packed = ends["packing"].groupBy("sequence_id").agg(F.sum("length").alias("n")).collect()
    whole = ends["packing"].where("start = 0").agg(F.sum("doc_tokens")).first()[0]
    assert sum(r.n for r in packed) == whole and all(r.n <= 2048 for r in packed)


def test_no_documents(spark):
    from corpus_pipeline import run

    assert run(spark, written(spark, [])).count() == 0
