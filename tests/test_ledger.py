"""The ledger keeps every URL when runs move into buckets, and is then joined where it lies."""

import re

import pytest

from ingestkit.operators import ledger as L
from ingestkit.operators.common import drop_seen
from ingestkit.sources.tables import Inputs


def _urls(spark, *names):
    return spark.createDataFrame([(f"http://x.test/{name}",) for name in names], "url string")


@pytest.fixture
def inputs(spark):
    return Inputs(spark, "").override(seen_urls=spark.createDataFrame([("http://x.test/old", 1)], L.LEDGER_SCHEMA))


def _left(spark, inputs, folder, run_id):
    inp, run_id = L.with_ledger(inputs, folder, run_id)
    rows = _urls(spark, "old", "r2", "r3", "r4", "r5", "r6", "new")
    left = drop_seen(rows, "url", inp.seen_urls, inp.seen_in_buckets).collect()
    return sorted(row.url[14:] for row in left), run_id


def test_runs_move_into_buckets(spark, inputs, tmp_path):
    folder = f"{tmp_path}/ledger"
    assert _left(spark, inputs, folder, None) == (["new", "r2", "r3", "r4", "r5", "r6"], 2)
    for run in (2, 3, 4):
        L.write_ledger_partition(_urls(spark, f"r{run}"), folder, run)
        assert L.compact_ledger(spark, folder, runs_apart=3) == (run == 4)
    assert L.bucketed_ledger(spark, folder)[1] == 4
    assert _left(spark, inputs, folder, None) == (["new", "r5", "r6"], 5)
    assert _left(spark, inputs, folder, 3) == (["new", "r3", "r5", "r6"], 3)  # a replay does not see itself
    for run in (5, 6):
        L.write_ledger_partition(_urls(spark, f"r{run}", "r2"), folder, run)
    assert _left(spark, inputs, folder, None) == (["new"], 7)
    assert L.compact_ledger(spark, folder, runs_apart=2)
    assert _left(spark, inputs, folder, None) == (["new"], 7)
    assert L.bucketed_ledger(spark, folder)[0].count() == 7  # r2 was met in runs 2, 5 and 6


def test_failed_version_leaves_the_one_before(spark, inputs, tmp_path, monkeypatch):
    folder = f"{tmp_path}/ledger"
    L.write_ledger_partition(_urls(spark, "r2"), folder, 2)
    assert L.compact_ledger(spark, folder, runs_apart=1)
    L.write_ledger_partition(_urls(spark, "r3"), folder, 3)
    with monkeypatch.context() as broken:
        broken.setattr(L, "VERSION_SCHEMA", "no such type")
        with pytest.raises(Exception):
            L.compact_ledger(spark, folder, runs_apart=1)
    assert L.bucketed_ledger(spark, folder)[1] == 2
    assert _left(spark, inputs, folder, None) == (["new", "r4", "r5", "r6"], 4)


def test_bucketed_ledger_is_not_moved(spark, inputs, tmp_path):
    folder = f"{tmp_path}/ledger"
    L.write_ledger_partition(_urls(spark, *map(str, range(500))), folder, 2)
    L.compact_ledger(spark, folder, runs_apart=1)
    buckets, _ = L.bucketed_ledger(spark, folder)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = drop_seen(_urls(spark, "7", "new"), "url", buckets)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    ledger_side = plan[plan.index("SortMergeJoin"):].split("\n   +- ")[-1]
    assert "Bucketed: true" in ledger_side and "Exchange" not in ledger_side
    assert len(re.findall("Exchange", plan)) == 1
