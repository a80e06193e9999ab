"""Sources and sinks round-trip their values exactly through fresh folders."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from helpers import rows_of
from reviewlens.sources import libsvm, reports
from reviewlens.sources.lexicon import load_lexicon, read_lexicon_files

# Made-up report values with padding, tabs, newlines, quotes, accents and emptiness.
ODD_VALUES = [" lead", "trail ", "  ", "", None, "tab\tinside", "line\nbreak", 'quote " mark', "Montréal", "a\r\nb", "back\\slash"]


def test_tsv_round_trip_keeps_odd_values(spark, scratch_dir):
    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.StringType()), T.StructField("x", T.DoubleType())])
    df = spark.createDataFrame([(i, v, i / 3) for i, v in enumerate(ODD_VALUES)], schema)
    path = reports.write_tsv_report(df, f"{scratch_dir}/plain", order_by=["k"])
    assert rows_of(reports.read_tsv_report(spark, path, schema)) == rows_of(df)
    parted = reports.write_tsv_report(df, f"{scratch_dir}/parted", order_by=["k"], partition_by=reports.partition_label("v", "v"))
    assert rows_of(reports.read_tsv_report(spark, parted, schema)) == rows_of(df)


def test_tsv_report_is_headerless_and_ordered(spark, scratch_dir):
    df = spark.createDataFrame([("b", 2), ("a", 3), ("c", 1)], "city string, n long")
    path = reports.write_tsv_report(df, f"{scratch_dir}/r", order_by=["n"])
    lines = spark.read.text(path).collect()
    assert [line.value for line in lines] == ["c\t1", "b\t2", "a\t3"]


def test_json_lines_keep_null_fields(spark, scratch_dir):
    df = spark.createDataFrame([("r1", None, ["a"]), ("r2", "x", None)], "id string, v string, arr array<string>")
    path = reports.write_json_lines(df, f"{scratch_dir}/j")
    texts = sorted(r.value for r in spark.read.text(path).collect())
    assert texts == ['{"id":"r1","v":null,"arr":["a"]}', '{"id":"r2","v":"x","arr":null}']
    assert rows_of(spark.read.schema(df.schema).json(path)) == rows_of(df)


def test_libsvm_round_trip_with_zero_features(spark, scratch_dir):
    df = spark.createDataFrame([(1.0, 2, 0, 5), (0.0, 0, 0, 0), (1.0, 0, 3, 3)], "label double, pos int, neg int, total int")
    path = libsvm.write_libsvm(df, "label", ["pos", "neg", "total"], f"{scratch_dir}/svm")
    parsed = []
    for line in (r.value for r in spark.read.text(path).collect()):
        label, *pairs = line.split(" ")
        feats = dict.fromkeys((1, 2, 3), 0.0)
        for pair in pairs:
            index, value = pair.split(":")
            assert int(index) in feats
            feats[int(index)] = float(value)
        parsed.append((float(label), feats[1], feats[2], feats[3]))
    assert sorted(parsed) == [(0.0, 0.0, 0.0, 0.0), (1.0, 0.0, 3.0, 3.0), (1.0, 2.0, 0.0, 5.0)]
    back = libsvm.libsvm_as_columns(libsvm.read_libsvm(spark, path, 3), 3)
    assert rows_of(back) == [(0.0, 0.0, 0.0, 0.0), (1.0, 0.0, 3.0, 3.0), (1.0, 2.0, 0.0, 5.0)]


def test_libsvm_round_trip_job_equals_export(spark, odd_dir):
    from reviewlens.plans.model_jobs import labelled_points_export_job, libsvm_round_trip_job

    exported = labelled_points_export_job(spark, odd_dir).selectExpr(
        "label", "cast(pos as double) f1", "cast(neg as double) f2", "cast(total as double) f3"
    )
    assert rows_of(libsvm_round_trip_job(spark, odd_dir)) == rows_of(exported)


def test_lexicon_from_files_and_table(spark, scratch_dir, odd_dir):
    pos_path, neg_path = f"{scratch_dir}/pos.txt", f"{scratch_dir}/neg.txt"
    with open(pos_path, "w", encoding="utf-8") as f:
        f.write(" good \nGreat\n\na+\ngood\n")
    with open(neg_path, "w", encoding="utf-8") as f:
        f.write("bad\n\tgood\n")
    got = sorted(tuple(r) for r in read_lexicon_files(spark, pos_path, neg_path).collect())
    assert got == [("Great", "positive"), ("a+", "positive"), ("bad", "negative"), ("good", "negative"), ("good", "positive")]
    table = spark.read.parquet(f"{odd_dir}/sentiment_words.parquet")
    rows = duckdb.sql(f"SELECT word, polarity FROM '{odd_dir}/sentiment_words.parquet'").fetchall()
    want = sorted({(w.strip(), p) for w, p in rows if w.strip()})
    assert sorted(tuple(r) for r in load_lexicon(table).collect()) == want


def test_read_delimited_whitespace_runs(spark, scratch_dir):
    path = f"{scratch_dir}/ws.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("b1  2015-09\t3\n\nb2 2015-10   4\n")
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("month", T.StringType()), T.StructField("n", T.LongType())])
    got = sorted(tuple(r) for r in reports.read_delimited(spark, path, schema, sep=None).collect())
    assert got == [("b1", "2015-09", 3), ("b2", "2015-10", 4)]


def test_entities_from_json_lines_and_split_by_type(spark, scratch_dir):
    from reviewlens.sources import feed
    from reviewlens.sources.tables import RAW_LINES, read_entity

    path = f"{scratch_dir}/tips.json"
    with open(path, "w", encoding="utf-8") as f:
        f.write('{"user_id": "u1", "business_id": "b1", "text": "t", "likes": 2, "type": "tip"}\n')
        f.write('{"user_id": "u2", "business_id": "b2", "type": "tip"}\n')
    tips = read_entity(spark, path, "tip")
    assert sorted((r.user_id, r.likes) for r in tips.collect()) == [("u1", 2), ("u2", None)]
    raw = spark.createDataFrame([(1, None, '{"type": "tip", "user_id": "u1", "business_id": "b1"}'),
                                 (2, None, '{"type": "checkin", "business_id": "b1"}')], RAW_LINES)
    tables = feed.split_by_type(feed.parse_feed(raw))
    assert set(tables) == {"business", "user", "review", "tip"}
    assert tables["tip"].count() == 1 and tables["review"].count() == 0


def test_dense_points_and_other_separators(spark, scratch_dir):
    path = f"{scratch_dir}/dense.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("1 2 0 5\n0  0 0 0\n\n")
    rows = sorted((r.label, tuple(r.features.toArray())) for r in libsvm.read_dense_points(spark, path).collect())
    assert rows == [(0.0, (0.0, 0.0, 0.0)), (1.0, (2.0, 0.0, 5.0))]
    df = spark.createDataFrame([("a b", 1), ("c", 2)], "w string, n long")
    out = reports.write_tsv_report(df, f"{scratch_dir}/colon", order_by=["n"], sep=":")
    assert [r.value for r in spark.read.text(out).collect()] == ["a b:1", "c:2"]
    assert rows_of(reports.read_tsv_report(spark, out, df.schema, sep=":")) == rows_of(df)


def test_partitioned_report_keeps_order_across_part_files(spark, scratch_dir):
    import glob

    rows = [("a" if i % 3 else "b", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "label string, n long").repartition(7)
    path = reports.write_tsv_report(df, f"{scratch_dir}/ordered", order_by=[F.col("n").desc()],
                                    partition_by=reports.partition_label("label", "label"))
    for label in ("a", "b"):
        files = sorted(glob.glob(f"{path}/report=label-{label}/part-*"))
        values = [int(line.split("\t")[1]) for f in files for line in open(f, encoding="utf-8").read().splitlines()]
        assert values == sorted((n for lab, n in rows if lab == label), reverse=True)
