"""Column helpers, cleaning operators and readers on small rows built here (odd rows included)."""

import datetime as dt
import glob
import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import scalar as S
from ledgerlens.operators import cleaning as C
from ledgerlens.operators.joins import convert_currency
from ledgerlens.plans.tickets import prepare_orders
from ledgerlens.sources import import_csv, read_tables, scan_csv, scan_csv_zip


def test_snake_case_with_clash(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Year of Release", "year_of release", "NA sales"])
    assert C.snake_case_columns(df).columns == ["year_of_release", "year_of_release_2", "na_sales"]


def test_coerce_and_cast(spark):
    df = spark.createDataFrame([("8.5",), ("tbd",), (None,), ("7.9",)], "s string")
    vals = [r.s for r in C.coerce_numeric(df, ["s"]).collect()]
    assert vals == [8.5, None, None, 7.9]
    ints = [r.s for r in C.cast_columns(C.coerce_numeric(df, ["s"]), {"s": "int"}).collect()]
    assert ints == [8, None, None, 7]


def test_fill_sentinel_recode(spark):
    df = spark.createDataFrame([("Нет информации", None), ("K-A", 3), (None, None)], "h string, n int")
    out = C.fill_constant(C.sentinel_to_null(df, {"h": ["Нет информации"]}), {"n": -1})
    assert [(r.h, r.n) for r in out.collect()] == [(None, -1), ("K-A", 3), (None, -1)]
    assert [r.h for r in C.recode_values(df, "h", {"K-A": "E"}).collect()] == ["Нет информации", "E", None]


def test_dedup_keep_first_null_keys_equal_and_hot_key(spark):
    rows = [(None, "x", 5), (None, "x", 3), ("a", "x", 9)] + [("hot", "y", i) for i in range(1000, 4000)]
    df = spark.createDataFrame(rows, "k string, v string, id int")
    out = sorted(((r.k or ""), r.v, r.id) for r in C.dedup_keep_first(df, ["k", "v"], ["id"]).collect())
    assert out == sorted([("", "x", 3), ("a", "x", 9), ("hot", "y", 1000)])
    assert C.dedup_keep_first(C.dedup_keep_first(df, ["k", "v"], ["id"]), ["k", "v"], ["id"]).count() == 3


def test_dedup_keep_first_min_path_matches_row_path(spark):
    rows = [("a", 5), ("a", 3), ("b", None), ("b", 1), ("c", 7), ("c", 7), (None, 2), (None, None), ("d", None)]
    df = spark.createDataFrame(rows, "k string, id int")
    fast = C.dedup_keep_first(df, ["k"], ["id"])
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    # an extra column sends the same rows through the general first-row path
    general = C.dedup_keep_first(df.withColumn("tag", F.lit(1)), ["k"], ["id"]).drop("tag")

    def key(r):
        return (r.k or "", -1 if r.id is None else r.id)

    assert sorted(fast.collect(), key=key) == sorted(general.collect(), key=key)
    assert {(r.k, r.id) for r in fast.collect()} == {("a", 3), ("b", None), ("c", 7), (None, None), ("d", None)}


@pytest.mark.parametrize("max_repeated", [0, 100])
def test_rare_repeats_equal_the_plain_dedup(spark, max_repeated):
    rows = [(5, "a", 0.0), (3, "a", -0.0), (9, None, 1.0), (8, None, 1.0), (7, "b", None), (1, "b", 2.0), (2, "", None)]
    df = spark.createDataFrame(rows, "id long, k string, v double")
    out = C.dedup_rare_repeats(df, ["k", "v"], ["id"], max_repeated)
    assert out.columns == df.columns
    assert sorted(r.id for r in out.collect()) == [1, 2, 3, 7, 8] == sorted(r.id for r in C.dedup_keep_first(df, ["k", "v"], ["id"]).collect())


def test_dedup_normalized(spark):
    # made-up venue rows for the test: same place written with other case and spacing
    df = spark.createDataFrame(
        [("b2", "Кафе  Уют", "ул. Ленина, 1"), ("a1", "кафе уют", "УЛ. ЛЕНИНА, 1"), ("c3", "Other", "x")],
        "id string, name string, address string",
    )
    out = sorted(r.id for r in C.dedup_normalized(df, ["name", "address"], ["id"]).collect())
    assert out == ["a1", "c3"]


def test_sample_per_group_with_hot_group(spark):
    rows = [("hot", i) for i in range(3000)] + [("rare", i) for i in range(10_000, 10_004)]
    df = spark.createDataFrame(rows, "g string, id int")
    a = C.sample_per_group(df, ["g"], 10, "id", seed=7)
    b = C.sample_per_group(df.repartition(5), ["g"], 10, "id", seed=7)
    counts = {r.g: r["count"] for r in a.groupBy("g").count().collect()}
    assert counts == {"hot": 10, "rare": 4}
    assert sorted(r.id for r in a.collect()) == sorted(r.id for r in b.collect())
    assert sorted(r.id for r in a.collect()) != sorted(r.id for r in C.sample_per_group(df, ["g"], 10, "id", seed=8).collect())


def test_downcast(spark):
    df = spark.createDataFrame([(1, 300, 1.5, 16_777_217.0), (None, -5, 2.25, 1.0)], "a long, b long, c double, d double")
    plan = {r.column_name: r.narrow_type for r in C.narrow_type_exprs(df).collect()}
    assert plan == {"a": "tinyint", "b": "smallint", "c": "float", "d": "double"}
    assert [f.dataType.simpleString() for f in C.downcast_numeric(df).schema.fields] == ["tinyint", "smallint", "float", "double"]


def test_bands_days_rounding(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,), (8.0,), (10.0,)], "x double")
    band = S.bin_fixed("x", [0, 3, 8, 10], ["low", "mid", "high"], right=False)
    assert [r.b for r in df.select(band.alias("b")).collect()] == [None, "low", "mid", "high", None]
    t0 = dt.datetime(2025, 1, 1, 12)
    ts = spark.createDataFrame(
        [(t0, t0 - dt.timedelta(hours=1)), (t0, t0 + dt.timedelta(days=6, hours=23)), (t0, t0 + dt.timedelta(days=7))],
        "s timestamp, e timestamp",
    )
    assert [r.d for r in ts.select(S.elapsed_days("s", "e").alias("d")).collect()] == [-1, 6, 7]
    r = spark.createDataFrame([(2.5, 1250.0, 1.015)], "a double, b double, c double").select(
        S.round_half_up("a", 0).alias("a"), S.round_half_even("a", 0).alias("a2"),
        S.round_half_up("b", -2).alias("b"), S.round_half_even("c", 2).alias("c"),
    ).collect()[0]
    assert (r.a, r.a2, r.b, r.c) == (3.0, 2.0, 1300.0, 1.01)


def test_weekday_and_season(spark):
    df = spark.createDataFrame([(dt.date(2024, 9, 2),), (dt.date(2024, 9, 8),), (dt.date(2024, 5, 1),)], "d date")
    rows = df.select(S.date_weekday("d").alias("w"), S.date_weekday_name("d").alias("n"), S.date_season("d").alias("s")).collect()
    assert [(r.w, r.n, r.s) for r in rows] == [(0, "Monday", "осень"), (6, "Sunday", "осень"), (2, "Wednesday", None)]


def test_convert_currency(spark):
    orders = spark.createDataFrame(
        [(1, "kzt", 1000.0, dt.date(2024, 6, 1)), (2, "kzt", 1000.0, dt.date(2024, 6, 2)), (3, "rub", 50.0, dt.date(2024, 6, 2))],
        "id int, cur string, amount double, d date",
    )
    rates = spark.createDataFrame([(dt.date(2024, 6, 1), 100, 19.0, "kzt")], "data date, nominal int, curs double, cdx string")
    got = {r.id: r.out for r in convert_currency(orders, rates, "amount", "cur", "d", "out").collect()}
    assert got == {1: 190.0, 2: None, 3: 50.0}
    fb = {r.id: r.out for r in convert_currency(orders, rates, "amount", "cur", "d", "out", fallback=(1.0, 100.0)).collect()}
    assert fb[2] == 10.0


def test_csv_round_trip(spark, tmp_path):
    path = str(tmp_path / "t.csv")
    with open(path, "w", encoding="utf-8") as fh:
        # a made-up venue row for the test, with a quoted comma and quotes
        fh.write(',name,score\n0,"Кафе, ""Уют""",1.5\n1,x,\n')
    df = scan_csv(spark, path, index_col="row_id")
    assert df.columns == ["row_id", "name", "score"]
    assert [(r.row_id, r.name, r.score) for r in df.orderBy("row_id").collect()] == [(0, 'Кафе, "Уют"', 1.5), (1, "x", None)]


@pytest.mark.parametrize("range_bytes", [1, 7, 50, 1 << 26])
def test_quoted_line_breaks_survive_any_cut(spark, tmp_path, monkeypatch, range_bytes):
    # made-up texts that a careless CSV reader would alter
    texts = ["a\nb", None, "", '"\n"', "\r\n, \\ ", "Ночь", "\n\n\n", ' "x" ', "plain", "long\n" * 20]
    folder = tmp_path / "csv"
    folder.mkdir()
    for name, end, last in (("one.csv", "\n", "\n"), ("two x.csv", "\r\n", "")):
        rows = [f'{i},' + ("" if t is None else '"' + t.replace('"', '""') + '"') for i, t in enumerate(texts)]
        (folder / name).write_text(end.join(['ID,"the\nnote"', *rows]) + last, encoding="utf-8", newline="")
    (folder / "header.csv").write_text("ID,note\n")
    (folder / "empty.csv").write_text("")
    monkeypatch.setattr("ledgerlens.sources.csv_files.RANGE_BYTES", range_bytes)
    monkeypatch.setattr("ledgerlens.sources.csv_files.STEP_BYTES", 5)
    schema = T.StructType([T.StructField("note", T.StringType()), T.StructField("id", T.LongType())])
    found = scan_csv(spark, str(folder), schema, headers={"id": "ID", "note": "the\nnote"})
    assert sorted((r.id, r.note) for r in found.collect()) == sorted(2 * list(enumerate(texts)), key=lambda r: r[0])
    tasks = found.rdd.getNumPartitions()
    assert tasks == sum(-(-f.stat().st_size // range_bytes) for f in folder.iterdir())


def test_types_of_a_csv_file_are_inferred(spark, tmp_path):
    (tmp_path / "t.csv").write_text("a,b,c,d,e,f\n1,3000000000,1.5,2020-01-02,2020-01-02 10:00:00,x\n,1,2,2021-01-02,,\n")
    assert [t for _, t in scan_csv(spark, str(tmp_path / "t.csv")).dtypes] == ["int", "bigint", "double", "date", "timestamp", "string"]


def test_members_of_an_archive_are_read_apart(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "many.zip", "w", zipfile.ZIP_DEFLATED) as z:
        for i in range(6):
            z.writestr(f"part{i}.csv", "id\n" + "".join(f"{i * 1000 + j}\n" for j in range(1000)))
    rows = scan_csv_zip(spark, str(tmp_path), T.StructType([T.StructField("id", T.LongType())]))
    assert rows.rdd.getNumPartitions() == 6 and sorted(r.id for r in rows.collect()) == list(range(6000))


def test_zipped_csv_round_trip(spark, tmp_path):
    folder = tmp_path / "zips"
    folder.mkdir()
    for i in range(3):
        buf = io.StringIO()
        buf.write("user_id,event_dt,event_name,details\n")
        for j in range(5):
            buf.write(f"U{i}{j},2020-12-0{j + 1} 10:00:00,purchase,{j}.5\n")
        with zipfile.ZipFile(folder / f"part{i}.zip", "w") as z:
            z.writestr(f"part{i}.csv", buf.getvalue())
    schema = T.StructType(
        [T.StructField("user_id", T.StringType()), T.StructField("event_dt", T.TimestampType()),
         T.StructField("event_name", T.StringType()), T.StructField("details", T.StringType())]
    )
    df = scan_csv_zip(spark, str(folder), schema, "yyyy-MM-dd HH:mm:ss")
    rows = df.collect()
    assert len(rows) == 15
    assert {r.event_dt for r in rows} == {dt.datetime(2020, 12, d, 10) for d in range(1, 6)}
    assert df.where(F.col("user_id") == "U24").collect()[0].details == "4.5"


def test_zipped_csv_keeps_every_text(spark, tmp_path):
    # made-up texts that a careless CSV reader would alter
    texts = [None, "", "NULL", "NA", ' a "quoted", text ', "two\nlines\r\nand \\ more", "Ночь", "x" * 3_000_000]
    quoted = ["" if t is None else '"' + t.replace('"', '""') + '"' for t in texts]
    with zipfile.ZipFile(tmp_path / "odd.zip", "w") as z:
        z.writestr("rows.csv", "note,id,at\n" + "".join(f"{q},{i},2020-12-01T23:30:00.123456+02:00\n" for i, q in enumerate(quoted)))
        z.writestr("header_only.csv", "note,id,at\n")
        z.writestr("empty.csv", "")
    schema = T.StructType(
        [T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("at", T.TimestampType())]
    )
    rows = scan_csv_zip(spark, str(tmp_path), schema).orderBy("id").collect()
    assert [r.note for r in rows] == texts
    assert {r["at"].astimezone(dt.UTC) for r in rows} == {dt.datetime(2020, 12, 1, 21, 30, 0, 123456, dt.UTC)}


def test_downcast_leaves_fractions_of_decimals(spark):
    df = spark.sql("SELECT 1.25BD AS a, 7BD AS b, CAST('12345678901234567890123' AS decimal(30,0)) AS c")
    out = C.downcast_numeric(df)
    assert [t for _, t in out.dtypes] == ["decimal(3,2)", "tinyint", "decimal(30,0)"]
    assert str(out.collect()[0].a) == "1.25"


def test_downcast_stops_at_the_least_width(spark):
    df = spark.createDataFrame([(1, 2**40)], "a long, b long")
    assert [t for _, t in C.downcast_numeric(df, min_int_bits=32).dtypes] == ["int", "bigint"]


@pytest.mark.parametrize("zipped", [False, True])
def test_orders_from_csv_clean_like_the_table(spark, tmp_path, zipped):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    orders, events, rates = read_tables(spark, base, "ticket_orders", "event_catalog", "currency_rates")
    plain = str(tmp_path / "csv")
    orders.write.csv(plain, header=True)
    if zipped:
        for i, part in enumerate(glob.glob(plain + "/part-*.csv")):
            with zipfile.ZipFile(tmp_path / f"orders{i}.zip", "w") as z:
                z.write(part, "orders.csv")
    loaded = import_csv(spark, str(tmp_path / "*.zip") if zipped else plain, str(tmp_path), "ticket_orders")
    expected = prepare_orders(orders, events, rates)
    assert sorted(prepare_orders(loaded, events, rates).collect(), key=repr) == sorted(expected.collect(), key=repr)


def test_split_entities(spark):
    df = spark.createDataFrame([(1, "a", 10), (1, "a", 11), (2, None, None)], "cid int, name string, rid int")
    parts = C.split_entities(df, {"company": ["cid", "name"], "round": ["rid"]})
    assert parts["company"].count() == 2 and parts["round"].count() == 3


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_readers_use_explicit_schema(spark, scale):
    from ledgerlens.sources import SCHEMAS, read_table

    base = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    for name, schema in SCHEMAS.items():
        assert read_table(spark, base, name).schema == schema


def test_sort_rows_position_is_global(spark):
    from ledgerlens.operators.ranking import sort_rows

    rows = [(i % 97, float(i)) for i in range(5000)] + [(None, -1.0)]
    df = spark.createDataFrame(rows, "k int, v double").repartition(7)
    out = sort_rows(df, [F.col("k").desc_nulls_last(), F.col("v").asc()], position="pos").collect()
    assert [r.pos for r in out] == list(range(1, len(rows) + 1))
    expected = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[1]))
    assert [(r.k, r.v) for r in out] == expected
