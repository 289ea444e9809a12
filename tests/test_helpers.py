import pytest

from meridian.__main__ import parameters
from meridian.operators.joins import bounded_broadcast
from meridian.plans import accidents, climate
from meridian.sources.tables import spread


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_within_the_bound(spark):
    small = spark.range(10)
    assert _hinted(bounded_broadcast(small, max_rows=10))
    assert not _hinted(bounded_broadcast(spark.range(11), max_rows=10))


def test_spread_only_rebalances_thin_scans(spark, scratch):
    spark.range(1000).coalesce(1).write.parquet(f"{scratch}/one")
    thin = spark.read.parquet(f"{scratch}/one")
    assert thin.rdd.getNumPartitions() == 1
    assert spread(thin).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    wide = spark.range(0, 1000, 1, spark.sparkContext.defaultParallelism * 2)
    assert spread(wide).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism * 2


def test_command_line_parameters_are_those_of_the_query():
    assert parameters(accidents.accidents_within_radius, ["lat=40.5", "lng=-74", "d=1"]) == {"lat": 40.5, "lng": -74, "d": 1}
    assert parameters(climate.city_above_mean_counts, ["country=Côte d'Or"]) == {"country": "Côte d'Or"}
    with pytest.raises(ValueError):
        parameters(climate.city_above_mean_counts, ["town=x"])


def test_rank_job_from_the_command_line_reads_text_and_json(spark, scratch, monkeypatch):
    from meridian import __main__ as command
    from meridian.sources.graph_files import parse_rank_lines
    with open(f"{scratch}/links.txt", "w", encoding="utf-8") as handle:
        handle.write("# made-up links\n1 2\n2 1\n2 3\n")
    with open(f"{scratch}/vectors.json", "w", encoding="utf-8") as handle:
        handle.write('{"1": [1, 0], "2": [1, 0], "3": [0, 1]}')
    monkeypatch.setattr(command, "build_session", lambda *_, **__: spark)
    assert command.main(["run_rank_job", "--set", f"lines_path={scratch}/links.txt", f"run_dir={scratch}/run",
                         f"vectors_path={scratch}/vectors.json", "max_iter=1"]) == 0
    lines = spark.read.option("recursiveFileLookup", True).text(f"{scratch}/run/rank_text").withColumnRenamed("value", "line")
    assert {r.node: r.rank for r in parse_rank_lines(lines).collect()} == {1: 0.57, 2: 1.0, 3: 0.15}
    with pytest.raises(SystemExit):
        command.main(["run_rank_job", "--set", "run_dir=x"])
