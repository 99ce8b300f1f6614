"""Load jobs write their tables, report their counts, and replace (never append) on a rerun."""

import os
import zipfile
from types import MappingProxyType, SimpleNamespace

import pytest

from ledgerlens.plans import checkout, feed, startups, tickets, venues
from ledgerlens.session import checkpoint_root
from ledgerlens.sources import SCHEMAS, latest_version, read_latest, read_table, sinks, warehouse_path, write_table


def test_load_orders(spark, sf_dir, tmp_path):
    out = str(tmp_path / "orders")
    first = tickets.load_orders(spark, sf_dir, out)
    second = tickets.load_orders(spark, sf_dir, out)
    assert first.steps == second.steps
    assert read_latest(spark, out).count() == first.steps[-1][2] == tickets.prepare_orders_job(spark, sf_dir).count()
    assert [name for name, _, _ in first.as_rows()] == ["currency and revenue trim", "ticket trim", "duplicate orders"]
    assert all(removed >= 0 and 0 <= pct <= 100 for _, removed, pct in first.as_rows())


def test_load_venues(spark, sf_dir, tmp_path):
    out = str(tmp_path / "venues")
    report = venues.load_venues(spark, sf_dir, out)
    venues.load_venues(spark, sf_dir, out)
    assert report.duplicates_removed > 0
    assert read_latest(spark, out).count() == report.rows_out == read_table(spark, sf_dir, "venues").count() - report.duplicates_removed


def test_split_company_rounds(spark, sf_dir, tmp_path):
    out = str(tmp_path / "split")
    report = startups.split_company_rounds(spark, sf_dir, out)
    again = startups.split_company_rounds(spark, sf_dir, out)
    assert report == again
    assert report.companies == startups.company_split_job(spark, sf_dir).count()
    rounds = read_latest(spark, f"{out}/rounds")
    assert rounds.count() == rounds.select("funding_round_id").distinct().count() == report.rounds


def test_run_conversion_experiment(spark, sf_dir, tmp_path):
    out = str(tmp_path / "conversion")
    run = checkout.run_conversion_experiment(spark, sf_dir, out)
    arms = {r.group: r for r in read_latest(spark, f"{out}/conversion_per_arm").collect()}
    res = run.result.collect()[0]
    assert arms["A"].visitors == res.visitors_a and arms["B"].buyers == res.buyers_b
    assert run.removed_users == checkout.removed_participants_job(spark, sf_dir).count()


def test_rerun_replaces_for_readers_and_deletes_nothing(spark, tmp_path):
    out = str(tmp_path / "table")
    first = write_table(spark.range(5), out)
    assert read_latest(spark, out).count() == 5
    # a run stopped before its commit: data written, no log row
    spark.range(100).write.parquet(os.path.join(out, "version=99999999999999999999-stopped"))
    assert read_latest(spark, out).count() == 5
    second = write_table(spark.range(3).selectExpr("id", "id % 2 AS odd"), out, partition_by=["odd"])
    assert latest_version(spark, out) == second != first
    assert sorted((r.id, r.odd) for r in read_latest(spark, out).collect()) == [(0, 0), (1, 1), (2, 0)]
    assert spark.read.parquet(first).count() == 5


def test_table_without_committed_version_is_not_read(spark, tmp_path):
    out = str(tmp_path / "never_committed")
    # data of a run stopped before its commit, and an empty log
    spark.range(3).write.parquet(os.path.join(out, "version=00000000000000000001-stopped"))
    spark.range(0).selectExpr("CAST(id AS STRING) AS version").write.parquet(os.path.join(out, "committed"))
    with pytest.raises(FileNotFoundError):
        read_latest(spark, out)


def test_a_cluster_needs_a_shared_warehouse():
    def session(master, folder, **conf):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={"spark.sql.warehouse.dir": folder, **conf})

    unset = "file:" + os.path.abspath("spark-warehouse")
    shared = {"spark.checkpoint.dir": "hdfs://checkpoints"}
    assert warehouse_path(session("local[4]", unset, **shared), "t") == f"{unset}/ledgerlens/t"
    assert warehouse_path(session("yarn", "hdfs://shared", **shared), "t") == "hdfs://shared/ledgerlens/t"
    assert warehouse_path(session("yarn", unset, **shared), "t") == "hdfs://checkpoints/ledgerlens/t"
    assert warehouse_path(session("local-cluster[3,2,1024]", unset, **shared), "t") == "hdfs://checkpoints/ledgerlens/t"
    # the job has changed its working folder since the session began
    assert warehouse_path(session("yarn", "file:/elsewhere/spark-warehouse", **shared), "t") == "hdfs://checkpoints/ledgerlens/t"
    with pytest.raises(ValueError):
        warehouse_path(session("yarn", unset), "t")


@pytest.fixture
def cluster(spark, monkeypatch):
    """The session as a cluster's: its warehouse is unset, its checkpoint folder shared."""
    checkpoint_root(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    return spark


def shared_rows(spark, table):
    return read_latest(spark, os.path.join(checkpoint_root(spark), "ledgerlens", table)).count()


CLUSTER_LOADS = {
    "checkout_events": checkout.checkout_events_load_job,
    "company_profile": startups.company_profile_job,
    "startups/companies": startups.company_split_job,
    "checkout_test/conversion_per_arm": checkout.conversion_experiment_job,
    "feed_sessions": feed.feed_sessions_load_job,
    "staff_education": startups.staff_education_table_job,
    "ticket_orders": tickets.prepare_orders_job,
    "ticket_dashboard": tickets.ticket_dashboard_cube_job,
    "venues": venues.venue_dedup_job,
}


@pytest.mark.parametrize("table", CLUSTER_LOADS)
def test_load_writes_to_shared_storage_on_a_cluster(cluster, sf_dir, table):
    assert CLUSTER_LOADS[table](cluster, sf_dir).count() > 0
    assert shared_rows(cluster, table) > 0


def test_company_export_loads_to_shared_storage_on_a_cluster(cluster, tmp_path):
    # a made-up company
    names = [startups.COMPANY_EXPORT_HEADERS[c] for c in SCHEMAS["company_rounds"].fieldNames()]
    (tmp_path / "companies.csv").write_text(f"{','.join(names)}\n7,Acme{',' * (len(names) - 2)}\n", encoding="utf-8")
    rows = startups.load_company_export(cluster, str(tmp_path)).collect()
    assert [(r.company_id, r.name) for r in rows] == [(7, "Acme")]
    assert shared_rows(cluster, "company_export") == 1


def test_event_archives_load_to_shared_storage_on_a_cluster(cluster, tmp_path):
    # a made-up event
    with zipfile.ZipFile(tmp_path / "events.zip", "w") as archive:
        archive.writestr("events.csv", "user_id,event_dt,event_name,details\nu1,2020-12-07 08:00:00,login,\n")
    rows = checkout.load_event_archives(cluster, str(tmp_path)).collect()
    assert [(r.user_id, r.event_name, r.details) for r in rows] == [("u1", "login", None)]
    assert shared_rows(cluster, "event_archive") == 1


@pytest.fixture
def local_cluster(spark, monkeypatch, tmp_path):
    """The session as that of a cluster on one machine, with a new shared folder."""
    for module in (globals(), vars(sinks)):
        monkeypatch.setitem(module, "checkpoint_root", lambda _: str(tmp_path / "shared"))
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[3,2,1024]")
    return spark


LOCAL_CLUSTER_LOADS = [
    "company_profile",
    "startups/companies",
    "checkout_test/conversion_per_arm",
    "feed_sessions",
    "staff_education",
    "ticket_orders",
    "ticket_dashboard",
    "venues",
]


@pytest.mark.parametrize("table", LOCAL_CLUSTER_LOADS)
def test_load_writes_to_shared_storage_on_a_local_cluster(local_cluster, sf_dir, table):
    assert CLUSTER_LOADS[table](local_cluster, sf_dir).count() > 0
    assert shared_rows(local_cluster, table) > 0


def test_company_export_loads_to_shared_storage_on_a_local_cluster(local_cluster, tmp_path):
    test_company_export_loads_to_shared_storage_on_a_cluster(local_cluster, tmp_path)


def test_event_archives_load_to_shared_storage_on_a_local_cluster(local_cluster, tmp_path):
    test_event_archives_load_to_shared_storage_on_a_cluster(local_cluster, tmp_path)


def test_a_local_session_without_checkpoint_folder_gets_one():
    folders = []
    context = SimpleNamespace(master="local-cluster[3,2,1024]", setCheckpointDir=folders.append, getCheckpointDir=lambda: folders[-1] if folders else None)
    session = SimpleNamespace(sparkContext=context, conf=MappingProxyType({}))  # Spark refuses to change this setting later
    assert checkpoint_root(session) == checkpoint_root(session) == folders[0]
