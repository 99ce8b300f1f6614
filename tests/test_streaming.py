import os

from pyspark.sql import functions as F

from ledgerlens.plans.feed import FEED_TEST_MONITOR_SQL, arm_users_by_day, load_sessions
from ledgerlens.sources import read_table
from ledgerlens.streaming.monitor import watch_feed_test
from ledgerlens.streaming.sessions import load_new_sessions
from tests.oracle import assert_same_rows


def _rows(df):
    return sorted(tuple(r) for r in df.select(*sorted(df.columns)).collect())


def test_incremental_load_equals_batch_and_is_exactly_once(spark, tmp_path):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    sessions = read_table(spark, base, "feed_sessions")
    cut = sessions.agg(F.percentile_approx(F.unix_date("session_date"), 0.5)).collect()[0][0]
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    sessions.where(F.unix_date("session_date") <= cut).write.parquet(landing + "/part1")
    load_new_sessions(spark, landing + "/*", out, ckpt)
    first = spark.read.parquet(out).count()
    sessions.where(F.unix_date("session_date") > cut).write.parquet(landing + "/part2")
    load_new_sessions(spark, landing + "/*", out, ckpt)
    load_new_sessions(spark, landing + "/*", out, ckpt)
    streamed = spark.read.parquet(out)
    expected = load_sessions(sessions)
    assert 0 < first < streamed.count()
    assert _rows(streamed.select(*expected.columns)) == _rows(expected)


def test_monitor_continues_and_counts_no_delivery_twice(spark, sf_dir, tmp_path):
    sessions = read_table(spark, sf_dir, "feed_sessions")
    landing, seen, ckpt = (str(tmp_path / name) for name in ("landing", "seen", "ckpt"))
    watch = lambda: watch_feed_test(spark, landing + "/*", seen, ckpt, max_files_per_trigger=1)
    sessions.where("session_number % 2 = 0").repartition(3).write.parquet(landing + "/late")
    assert _rows(watch()) == _rows(arm_users_by_day(sessions.where("session_number % 2 = 0")))
    sessions.write.parquet(landing + "/all")  # the first half is delivered again
    assert_same_rows(watch(), sf_dir, FEED_TEST_MONITOR_SQL)
    assert_same_rows(watch(), sf_dir, FEED_TEST_MONITOR_SQL)


def test_monitor_before_any_test_session(spark, sf_dir, tmp_path):
    landing = str(tmp_path / "landing")
    read_table(spark, sf_dir, "feed_sessions").where("test_group IS NULL").write.parquet(landing)
    assert watch_feed_test(spark, landing, str(tmp_path / "seen"), str(tmp_path / "ckpt")).isEmpty()
