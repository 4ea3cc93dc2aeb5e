"""How the work is spread over tasks, which decides how much memory one of them needs."""

from __future__ import annotations

from pyspark.sql import functions as F

from batchgate import session
from batchgate.operators.preflight import repeated_result_lines
from batchgate.operators.results import ResultLines
from batchgate.sources.tables import load_tables
from datasets import data_dir


def test_lines_are_dealt_to_tasks_of_a_fixed_size(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    rows = spark.range(5000, numPartitions=1).withColumn("twice", F.col("id") % 2500)
    dealt = session.deal(rows, 5000, "twice")
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert dealt.rdd.getNumPartitions() == 50 and sum(sizes) == 5000 and max(sizes) < 300


def test_gene_findings_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    t = load_tables(spark, data_dir("sf0.001"))
    few = ResultLines(t.result_files, t.result_lines, t.manifest_lines, t.genes).gene_findings.collect()
    monkeypatch.setattr(session, "ROWS_PER_TASK", 10**9)
    one = ResultLines(t.result_files, t.result_lines, t.manifest_lines, t.genes).gene_findings.collect()
    assert few and sorted(map(repr, few)) == sorted(map(repr, one))


def test_repeated_lines_are_grouped_where_they_were_dealt(spark, monkeypatch, capsys):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    t = load_tables(spark, data_dir("sf0.001"))
    lines = t.result_lines.count()
    assert lines > 1000
    repeated_result_lines(t.result_lines).explain()
    assert f", {-(-lines // 100)}), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_result_lines_stay_in_place_when_files_are_looked_up(spark, capsys):
    t = load_tables(spark, data_dir("sf0.001"))
    r = ResultLines(t.result_files, t.result_lines, t.manifest_lines)
    for lines in (r.usable_lines(t.batches.select("batch_id")), r.problem_lines()):
        assert lines.count()
        lines.explain()
        plan = capsys.readouterr().out
        assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lines_to_publish_are_not_checked_for_numbers_again(spark, capsys):
    t = load_tables(spark, data_dir("sf0.001"))
    r = ResultLines(t.result_files, t.result_lines, t.manifest_lines)
    usable = r.usable_lines(t.batches.select("batch_id"))
    usable.explain()
    assert "RLIKE" not in capsys.readouterr().out
    resolved = r.resolved().where("experiment_id is not null and gene_id is not null and log2fc is not null and not isnan(log2fc)")
    columns = ["batch_id", "gene_id", "experiment_id", "log2fc", "stat_value"]
    assert not usable.select(columns).exceptAll(resolved.select(columns)).count()
    assert usable.count() == resolved.count()
