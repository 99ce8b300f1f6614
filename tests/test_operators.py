"""Table operators against direct Python on small rows built here: missing values, repeats and a hot key."""

import datetime as dt
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions import scalar as S
from ledgerlens.operators import aggregates as A
from ledgerlens.operators import cleaning as C
from ledgerlens.operators import joins as J
from ledgerlens.operators import outliers as L
from ledgerlens.operators import quantiles as Q
from ledgerlens.operators import ranking as R
from ledgerlens.operators import stats as X
from ledgerlens.operators.association import phik_matrix
from ledgerlens.operators.chains import chain_ends

ROWS = [
    ("u1", "A", "x", 10.0, 1),
    ("u1", "A", "x", 10.0, 1),
    ("u2", "B", "y", 5.0, 0),
    ("u3", "B", None, None, 1),
    (None, "A", "x", 7.5, 0),
    ("u4", "A", "z", -2.0, 0),
    ("u5", None, "y", 3.0, None),
] + [("hot", "B", "x", float(i), i % 2) for i in range(300)]
SCHEMA = "user string, grp string, cat string, v double, flag int"
USER, GRP, CAT, V, FLAG = range(5)


@pytest.fixture(scope="module")
def df(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def _rows(frame, *cols):
    return sorted((tuple(r[c] for c in cols) for r in frame.collect()), key=repr)


def _linear(values, p):
    return float(np.quantile(np.array(sorted(values)), p))


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


def test_projection_and_filters(spark, df):
    assert C.project_columns(df, keep=["user", "v", "cat"], drop=["cat"], rename={"v": "value"}).columns == ["user", "value"]
    assert C.drop_null_rows(df, ["user", "cat"]).count() == sum(r[USER] is not None and r[CAT] is not None for r in ROWS)
    assert C.filter_predicate(df, F.col("v") > 5).count() == sum(r[V] is not None and r[V] > 5 for r in ROWS)
    assert C.filter_in_list(df, "cat", ["x", "z"]).count() == sum(r[CAT] in ("x", "z") for r in ROWS)
    assert C.filter_between(df, "v", 0, 10).count() == sum(r[V] is not None and 0 <= r[V] <= 10 for r in ROWS)
    assert C.dedup_rows(df).count() == len(set(ROWS))
    pairs = spark.createDataFrame([(None, "b1"), ("a2", "b2"), (None, None)], "a string, b string")
    assert [r.a for r in C.fill_from_column(pairs, "a", "b").collect()] == ["b1", "a2", None]


def test_parse_datetimes(spark):
    raw = spark.createDataFrame([("2024-01-02 03:04:05", "02.01.2024 03:04"), ("not a time", None)], "created_at string, seen string")
    by_suffix = C.parse_datetimes(raw).collect()
    assert [r.created_at for r in by_suffix] == [dt.datetime(2024, 1, 2, 3, 4, 5), None]
    assert [r.seen for r in by_suffix] == ["02.01.2024 03:04", None]
    with_fmt = C.parse_datetimes(raw, ["seen"], fmt="dd.MM.yyyy HH:mm").collect()
    assert [r.seen for r in with_fmt] == [dt.datetime(2024, 1, 2, 3, 4), None]


@pytest.fixture(scope="module")
def sides(spark):
    left = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n"), (3, "c")], "k int, l string")
    right = spark.createDataFrame([(1, "r1"), (1, "r1b"), (3, "r3"), (None, "rn"), (4, "r4")], "k int, r string")
    return left, right


def test_equi_joins_never_match_missing_keys(sides):
    left, right = sides
    lrows, rrows = _rows(left, "k", "l"), _rows(right, "k", "r")
    inner = sorted(((k, lv, rv) for k, lv in lrows for k2, rv in rrows if k is not None and k == k2), key=repr)
    assert _rows(J.join_inner(left, right, ["k"]), "k", "l", "r") == inner
    matched = {k for k, _, _ in inner}
    outer_left = inner + [(k, lv, None) for k, lv in lrows if k not in matched or k is None]
    assert _rows(J.join_left(left, right, ["k"]), "k", "l", "r") == sorted(outer_left, key=repr)
    full = outer_left + [(k, None, rv) for k, rv in rrows if k not in {k for k, _ in lrows} or k is None]
    assert _rows(J.join_full(left, right, ["k"]), "k", "l", "r") == sorted(full, key=repr)
    assert _rows(J.join_semi(left, right, ["k"]), "k") == [(1,), (3,)]
    assert _rows(J.join_anti(left, right, ["k"]), "k") == sorted([(2,), (None,)], key=repr)


def test_join_helpers(spark, sides):
    left, right = sides
    clash = J.join_inner(left.withColumn("r", F.lit("left")), right, ["k"])
    assert {"r_x", "r_y"} <= set(clash.columns)
    total = right.agg(F.count(F.lit(1)).alias("right_rows"))
    assert {r.right_rows for r in J.join_scalar(left, total).collect()} == {len(right.collect())}
    attached = J.join_group_aggregate(right, ["k"], [F.count(F.lit(1)).alias("per_key")], where=F.col("r") != "r1b")
    # the row with a missing key matches no group, as in SQL
    assert _rows(attached, "r", "per_key") == sorted([("r1", 1), ("r1b", 1), ("r3", 1), ("rn", None), ("r4", 1)], key=repr)
    names = spark.createDataFrame([(1, "one"), (3, "three")], "k int, name string")
    star = J.join_star(left, [(names, ["k"]), (right.where("k = 3"), ["k"])])
    assert _rows(star, "k", "name", "r") == sorted([(1, "one", None), (2, None, None), (None, None, None), (3, "three", "r3")], key=repr)


def test_grouped_aggregates(df):
    by_grp = defaultdict(list)
    for r in ROWS:
        by_grp[r[GRP]].append(r)
    assert A.agg_global(df, [F.count(F.lit(1)).alias("n")]).collect()[0].n == len(ROWS)
    assert None not in {r.grp for r in A.agg_grouped(df, ["grp"], [F.count(F.lit(1)).alias("n")], drop_null_keys=True).collect()}
    distinct = {r.grp: (r.users, r.cats) for r in A.agg_count_distinct(df, ["grp"], {"users": "user", "cats": "cat"}).collect()}
    for g, rs in by_grp.items():
        assert distinct[g] == (len({r[USER] for r in rs} - {None}), len({r[CAT] for r in rs} - {None}))
    filtered = {r.grp: r.flagged for r in A.agg_filtered(df, ["grp"], {"flagged": F.col("flag") == 1}).collect()}
    assert filtered == {g: sum(r[FLAG] == 1 for r in rs) for g, rs in by_grp.items()}
    rate = {r.grp: (r.rows, r.flagged, r.rate) for r in A.agg_flag_rate(df, ["grp"], "flag").collect()}
    for g, rs in by_grp.items():
        flags = [r[FLAG] for r in rs if r[FLAG] is not None]
        assert rate[g][0] == len(rs) and rate[g][1] == (sum(flags) if flags else None)
        assert _close(rate[g][2], sum(flags) / len(flags) if flags else None)
    std = {r.grp: r["std"] for r in A.agg_stddev(df, ["grp"], "v").collect()}
    for g, rs in by_grp.items():
        vs = [r[V] for r in rs if r[V] is not None]
        assert _close(std[g], statistics.stdev(vs) if len(vs) > 1 else None)


def test_order_statistics(df):
    by_grp = defaultdict(list)
    for r in ROWS:
        if r[V] is not None:
            by_grp[r[GRP]].append(r[V])
    disc = {r.grp: r.percentile for r in A.agg_percentile_disc(df, ["grp"], "v", 0.3).collect()}
    for g, vs in by_grp.items():
        s = sorted(vs)
        assert disc[g] == next(x for i, x in enumerate(s, 1) if i / len(s) >= 0.3)
    lin = {r.grp: (r.q1, r.q9) for r in A.agg_quantile(df, ["grp"], "v", [0.25, 0.9], ["q1", "q9"]).collect()}
    for g, vs in by_grp.items():
        assert _close(lin[g][0], _linear(vs, 0.25)) and _close(lin[g][1], _linear(vs, 0.9))
    kept = L.trim_upper_quantile(df, "v", 0.9, ["grp"])
    expected = sorted((r for r in ROWS if r[V] is not None and r[V] <= _linear(by_grp[r[GRP]], 0.9)), key=repr)
    assert sorted(map(tuple, kept.collect()), key=repr) == expected
    bins = Q.quantile_bins(df, "v", 4).collect()
    assert sum(r.rows for r in bins) == sum(len(v) for v in by_grp.values())
    assert sorted(r.bin for r in Q.bin_quantile(df, "v", 4).collect()) == sorted(r.bin for r in bins) == [1, 2, 3, 4]


def test_percent_rank_and_ntile(spark):
    vals = [3.0, 1.0, 3.0, None, 7.0, 2.0]
    frame = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id int, v double")
    got = {r.id: r.pct_rank for r in Q.window_pct_rank(frame, "v").collect()}
    present = [v for v in vals if v is not None]
    for i, v in enumerate(vals):
        if v is None:
            assert got[i] is None
        else:
            below, ties = sum(x < v for x in present), sum(x == v for x in present)
            assert _close(got[i], (below + (ties + 1) / 2) / len(present))
    tiles = {r.id: r.ntile for r in R.window_ntile(frame.where("v IS NOT NULL"), 2, [F.col("v").desc(), F.col("id")]).collect()}
    order = sorted((i for i, v in enumerate(vals) if v is not None), key=lambda i: (-vals[i], i))
    assert [tiles[i] for i in order] == [1, 1, 1, 2, 2]


def test_group_reports(spark, df):
    total_users = len({r[USER] for r in ROWS} - {None})
    shares = {r.grp: r.users_share for r in A.share_of_total(df, ["grp"], {"users": F.count_distinct("user")}, {"users": F.count_distinct("user")}).collect()}
    for g in {r[GRP] for r in ROWS}:
        assert _close(shares[g], len({r[USER] for r in ROWS if r[GRP] == g} - {None}) / total_users)
    wide = A.pivot_aggregate(df, ["grp"], "cat", ["x", "y", "z"], F.count(F.lit(1)), fill=0).collect()
    counts = Counter((r[GRP], r[CAT]) for r in ROWS)
    assert all(w[c] == counts[(w.grp, c)] for w in wide for c in ["x", "y", "z"])
    dist = {r.cat: (r.A, r.B) for r in A.compare_distributions(df, "grp", "cat", ["A", "B"]).collect()}
    for seg, idx in (("A", 0), ("B", 1)):
        n = sum(r[GRP] == seg for r in ROWS)
        for cat in {r[CAT] for r in ROWS}:
            c = counts[(seg, cat)]
            assert _close(dist[cat][idx], c / n if c else None)
    overall = A.group_vs_overall(df, "grp", "v").collect()
    present = [r[V] for r in ROWS if r[V] is not None]
    assert {r.grp for r in overall} == {"A", "B"}
    assert all(_close(r.overall, sum(present) / len(present)) for r in overall)
    periods = spark.createDataFrame([("k", "s", 10.0), ("k", "s", 20.0), ("k", "a", 30.0), ("m", "a", 1.0)], "key string, p string, v double")
    change = {r.key: r.change_pct for r in A.period_change(periods, "key", "p", "v", "s", "a").collect()}
    assert _close(change["k"], (30.0 / 15.0 - 1) * 100) and change["m"] is None
    repeat = A.filter_repeat_entities(df, "user", 2, "n")
    per_user = Counter(r[USER] for r in ROWS if r[USER] is not None)
    assert _rows(repeat, "user", "n") == sorted(((u, n) for u, n in per_user.items() if n >= 2 for _ in range(n)), key=repr)
    having = {r.cat: r.rows for r in A.agg_having(df, ["cat"], [F.sum("v").alias("s")], 2).collect()}
    assert having == {c: n for c, n in Counter(r[CAT] for r in ROWS).items() if n > 2}
    two = {r.grp: r.mean_rows for r in A.agg_two_level(df, ["user"], ["grp"], [F.count(F.lit(1)).alias("n")], [F.avg("n").alias("mean_rows")]).collect()}
    for g in {r[GRP] for r in ROWS}:
        per = Counter(r[USER] for r in ROWS if r[GRP] == g)
        assert _close(two[g], sum(per.values()) / len(per))


def test_sorting_and_top_k(spark, df):
    days = spark.createDataFrame([("Wed",), ("Mon",), ("Sun",), ("Tue",)], "d string")
    assert [r.d for r in R.sort_by_category(days, "d", ["Mon", "Tue", "Wed"]).collect()] == ["Mon", "Tue", "Wed", "Sun"]
    present = df.where("v IS NOT NULL")
    values = sorted(r[V] for r in ROWS if r[V] is not None)
    assert [r.v for r in R.head_tail(present, 3, ["v"]).collect()] == values[:3]
    assert [r.v for r in R.head_tail(present, 2, ["v"], tail=True).collect()] == values[::-1][:2]
    counts = Counter(r[CAT] for r in ROWS)
    top = R.top_k_groups(df, ["cat"], F.count(F.lit(1)), 2, "n").collect()
    assert [(r.cat, r.n) for r in top] == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))[:2]
    with_other = {r.cat: r.n for r in R.top_k_with_other(df, "cat", {"n": F.count(F.lit(1))}, "n", 1).collect()}
    assert with_other == {"x": counts["x"], "other": len(ROWS) - counts["x"]}


def test_experiment_helpers(spark, df):
    arms = {g: [r for r in ROWS if r[GRP] == g] for g in ("A", "B")}
    n = {g: len(rs) for g, rs in arms.items()}
    s = {g: sum(r[FLAG] == 1 for r in rs) for g, rs in arms.items()}
    z = X.ztest_proportions(df, "flag", "grp", "A", "B").collect()[0]
    pooled = (s["A"] + s["B"]) / (n["A"] + n["B"])
    expected = (s["A"] / n["A"] - s["B"] / n["B"]) / math.sqrt(pooled * (1 - pooled) * (1 / n["A"] + 1 / n["B"]))
    assert (z.n_a, z.n_b, z.success_a, z.success_b) == (n["A"], n["B"], s["A"], s["B"])
    assert _close(z.z, expected) and math.isclose(z.p_value, math.erfc(abs(expected) / math.sqrt(2)), rel_tol=1e-6)
    lift = X.ab_rate_lift(df, "flag", "grp").collect()[0]
    rate = {g: statistics.mean(r[FLAG] for r in rs if r[FLAG] is not None) for g, rs in arms.items()}
    assert _close(lift.rate_a, rate["A"]) and _close(lift.lift, rate["B"] - rate["A"])
    need = X.sample_size_check(df, "user", 0.30, 0.33).collect()[0]
    assert (need.required_per_arm, need.actual_users, need.enough) == (4671, len({r[USER] for r in ROWS} - {None}), False)
    # made-up test assignments: user id, test name, arm
    listed = [("a", "t", "A"), ("b", "t", "B"), ("b", "other", "B"), ("c", "t", "A"), ("c", "t", "B"), ("d", "t", "B"), ("d", "other", "A"), ("e", "other", "B")]
    part = spark.createDataFrame(listed, "user string, test string, grp string")
    assert _rows(X.ab_remove_competing(part, "user", "test", "grp", "t"), "user", "grp") == [("a", "A"), ("d", "B")]
    target = part.where("test = 't'")
    assert _rows(X.ab_exclusive_users(target, "user", "grp"), "user") == [("a",), ("b",), ("d",)]


def test_phik_matrix_pairs(df):
    out = phik_matrix(df, ["grp", "cat", "v"], interval_cols=["v"], bins=4).collect()
    assert {(r.column_a, r.column_b) for r in out} == {("grp", "cat"), ("grp", "v"), ("cat", "v")}
    assert all(r.phik is None or 0.0 <= r.phik <= 1.0 for r in out)
    pairs = {(r.column_a, r.column_b): r.rows for r in out}
    assert pairs[("grp", "cat")] == sum(r[GRP] is not None and r[CAT] is not None for r in ROWS)


def test_scalar_helpers(spark):
    frame = spark.createDataFrame([("hELLO World", "ÀБc", 12.345, 1234567.0, dt.date(2024, 3, 5), 2.5)], "s string, u string, p double, t double, d date, h double")
    r = frame.select(
        S.str_lower("u").alias("lower"),
        S.str_tidy_label("s", {"world": "w."}).alias("label"),
        S.format_values("p", "percent").alias("pct"),
        S.format_values("t", "thousands").alias("thousands"),
        S.format_values("d", "iso_date").alias("iso"),
        S.date_month_name("d").alias("month"),
        S.date_month_name("d", pad=True).alias("month_padded"),
        S.round_value("h", 0, "half_up").alias("up"),
        S.round_value("h", 0, "half_even").alias("even"),
        S.round_value(F.lit(2.1), 0, "ceil").alias("ceil"),
        *[c.alias(f"part_{name}") for name, c in S.date_parts("d").items()],
    ).collect()[0]
    assert (r.lower, r.label, r.pct, r.thousands, r.iso) == ("àбc", "Hello w.", "12.3%", "1,234,567", "2024-03-05")
    assert (r.month, r.month_padded, r.up, r.even, r.ceil) == ("March", "March    ", 3.0, 2.0, 3)
    assert (r.part_year, r.part_month, r.part_date, r.part_year_start) == (2024, 3, dt.date(2024, 3, 5), dt.date(2024, 1, 1))


def test_join_keeps_the_right_tables_own_column_named_like_the_left_key(spark):
    people = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    education = spark.createDataFrame([(10, 1, "x"), (11, 3, "y")], "id int, person_id int, name string")
    rows = J.join_left(people, education, ["id"], ["person_id"]).orderBy("id").collect()
    assert [(r["id"], r["name_x"], r["id_y"], r["name_y"]) for r in rows] == [(1, "a", 10, "x"), (2, "b", None, None)]


def test_snake_case_names_never_clash(spark):
    df = spark.range(1).selectExpr("id", "id", "id").toDF("A", "a", "a 2")
    assert C.snake_case_columns(df).columns == ["a", "a_2", "a_2_2"]


def test_crosstab_leaves_missing_column_values_out(spark):
    df = spark.createDataFrame([("r", "x"), ("r", None), ("s", "y")], "r string, c string")
    got = {(r["r"], r["c"]): r["row_pct"] for r in A.crosstab_row_share(df, "r", "c").collect()}
    assert got == {("r", "x"): 100.0, ("r", "y"): 0.0, ("s", "x"): 0.0, ("s", "y"): 100.0}


def test_full_join_on_a_condition_keeps_both_keys(spark):
    left, right = spark.createDataFrame([(1,), (2,)], "a int"), spark.createDataFrame([(2,), (3,)], "b int")
    rows = J.join_full(left, right, F.col("a") == F.col("b")).collect()
    assert sorted(map(tuple, rows), key=repr) == [(1, None), (2, 2), (None, 3)]


def test_rank_sum_keeps_pinned_keys(spark):
    df = spark.createDataFrame([(k, float(10 - i), float(10 - i)) for i, k in enumerate("abcdef")], "k string, m double, s double")
    rows = R.rank_sum(df, "k", ["m", "s"], 2, pinned=["e", "a"]).collect()
    assert [(r.k, r.rank_sum) for r in rows] == [("a", 2), ("b", 4), ("e", 10)]


def test_crosstab_of_many_values_is_zero_filled(spark, monkeypatch):
    monkeypatch.setattr(A, "GRID_PART", 7)
    rows = [(["r", "s", None][i % 3], f"text {i % 50}") for i in range(120)]
    got = {(r["r"], r["c"]): (r["rows"], r["row_pct"]) for r in A.crosstab_row_share(spark.createDataFrame(rows, "r string, c string"), "r", "c").collect()}
    assert len(got) == 150
    assert all(got[key] == (rows.count(key), rows.count(key) * 100.0 / 40) for key in got)


def test_distinct_ids_by_bitmaps(spark):
    rows = [("a", i * 7919 % 100_000 - 5) for i in range(500)] * 2 + [("b", None), (None, 32768), (None, 32769), (None, 0), (None, -1)]
    df = spark.createDataFrame(rows, "k string, id long")
    assert {r.k: r.n for r in A.count_distinct_ids(df, ["k"], "id", "n").collect()} == {"a": 500, "b": 0, None: 4}


def test_chains_of_any_length_and_rings_end(spark):
    rng = random.Random(6)
    links = {i: i + 1 for i in range(100, 170)} | {i: rng.choice([120, 150, 400]) for i in range(200, 230)}
    links |= {300: 301, 301: 302, 302: 300, 310: 311, 311: 301, 320: 320, 330: 320, 400: 401}
    expected = {}
    for node in links:
        way = [links[node]]
        while way[-1] in links and links[way[-1]] not in way:
            way.append(links[way[-1]])
        if way[-1] in links:
            expected[node] = (min(way[way.index(links[way[-1]]) :]), None, True)
        else:
            expected[node] = (way[-1], len(way), False)
    found = chain_ends(spark.createDataFrame(list(links.items()), "node long, next long"))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected
    assert chain_ends(spark.createDataFrame([(5, 5)], "node long, next long")).collect() == [(5, 5, None, True)]
    assert chain_ends(spark.createDataFrame([], "node long, next long")).isEmpty()
