import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

from contrail.plans import jobs
from contrail.sources.sinks import PathConflictError, check_result_paths, qualified_path
from contrail.sources.tables import SchemaError
from tests.conftest import duck, same_rows
from tests.helpers import golden


def _inputs(d):
    return {t: f"{d}/{t}.parquet" for t in ("flights", "airlines", "airports")}


def test_refresh_all_marts_writes_five_folders_and_is_repeatable(spark, sf0001, tmp_dir):
    results = {n: f"{tmp_dir}/{n}" for n in jobs.MARTS}
    inp = _inputs(sf0001)
    report = jobs.refresh_all_marts(spark, inp["flights"], inp["airlines"], inp["airports"], results)
    counts = dict(tuple(r) for r in report.collect())
    assert set(counts) == set(jobs.MARTS)
    first = {n: sorted(map(tuple, spark.read.parquet(p).collect()), key=repr) for n, p in results.items()}
    for n, p in results.items():
        assert len(first[n]) == counts[n]
    jobs.refresh_all_marts(spark, inp["flights"], inp["airlines"], inp["airports"], results)
    again = {n: sorted(map(tuple, spark.read.parquet(p).collect()), key=repr) for n, p in results.items()}
    assert first == again


def test_overlapping_paths_fail_before_any_write(spark, sf0001, tmp_dir):
    inp = _inputs(sf0001)
    results = {n: f"{tmp_dir}/{n}" for n in jobs.MARTS}
    results["airline_summary"] = f"{tmp_dir}/top_aircraft/inner"
    with pytest.raises(PathConflictError):
        jobs.refresh_all_marts(spark, inp["flights"], inp["airlines"], inp["airports"], results)
    assert not any(os.path.exists(p) for p in results.values())
    with pytest.raises(PathConflictError):
        jobs.refresh_mart(spark, "top_aircraft", {"flights": inp["flights"]}, inp["flights"] + "/x")


def test_existing_result_untouched_when_validation_fails(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/top_aircraft"
    jobs.refresh_mart(spark, "top_aircraft", {"flights": f"{sf0001}/flights.parquet"}, out)
    before = sorted(map(tuple, spark.read.parquet(out).collect()))
    lacking = f"{tmp_dir}/no_tail"
    spark.read.parquet(f"{sf0001}/flights.parquet").drop("tail_number").write.parquet(lacking)
    with pytest.raises(SchemaError):
        jobs.refresh_mart(spark, "top_aircraft", {"flights": lacking}, out)
    assert sorted(map(tuple, spark.read.parquet(out).collect())) == before


def test_write_twice_keeps_only_second(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/routes"
    jobs.refresh_mart(spark, "top_routes", {"flights": f"{sf0001}/flights.parquet"}, out)
    df = jobs.refresh_mart(spark, "top_routes", {"flights": f"{sf0001}/flights.parquet"}, out)
    assert df.count() == 10


def test_mart_preview_is_prefix_of_written_mart(spark, sf001, tmp_dir):
    from contrail.plans.marts import TOP_ROUTES_SQL

    got = jobs.mart_preview(spark, f"{sf001}/flights.parquet", f"{tmp_dir}/p", n=4).collect()
    same_rows(got, duck(sf001, TOP_ROUTES_SQL)[:4], ordered=True)


def test_dedupe_and_quarantine_jobs(spark, sf001, tmp_dir):
    from contrail.plans.quality import DEDUPE_FLIGHTS_SQL, QUARANTINE_FLIGHTS_SQL

    inp = _inputs(sf001)
    deduped = jobs.dedupe_flights_job(spark, inp["flights"], f"{tmp_dir}/dedupe")
    same_rows(deduped.collect(), duck(sf001, DEDUPE_FLIGHTS_SQL))
    quarantined = jobs.quarantine_flights_job(
        spark, inp["flights"], inp["airlines"], inp["airports"], f"{tmp_dir}/ok", f"{tmp_dir}/q"
    )
    same_rows(quarantined.collect(), duck(sf001, QUARANTINE_FLIGHTS_SQL))
    accepted = spark.read.parquet(f"{tmp_dir}/ok").count()
    assert accepted + quarantined.count() == spark.read.parquet(inp["flights"]).count()


def test_path_checks():
    check_result_paths(["/a/out1", "/a/out2"], ["/a/in"])
    with pytest.raises(PathConflictError):
        check_result_paths(["/a/in/../in"], ["/a/in"])
    with pytest.raises(PathConflictError):
        check_result_paths(["file:///a/in/x"], ["/a/in"])
    check_result_paths(["s3a://b/x"], ["/x"])


def test_upper_case_stored_names_give_the_same_mart(spark, sf0001, tmp_dir):
    from contrail.plans.marts import TOP_ROUTES_SQL

    raw = spark.read.parquet(f"{sf0001}/flights.parquet")
    upper = f"{tmp_dir}/upper"
    raw.select([raw[c].alias(c.upper()) for c in raw.columns]).write.parquet(upper)
    got = jobs.refresh_mart(spark, "top_routes", {"flights": upper}, f"{tmp_dir}/out")
    same_rows(got.collect(), duck(sf0001, TOP_ROUTES_SQL))


def test_results_that_reach_an_input_through_links_or_schemes_are_refused(spark, sf0001, tmp_dir):
    source = f"{tmp_dir}/data/flights"
    spark.read.parquet(f"{sf0001}/flights.parquet").write.parquet(source)
    rows = spark.read.parquet(source).count()
    os.symlink(source, f"{tmp_dir}/link")
    os.symlink(f"{tmp_dir}/data", f"{tmp_dir}/parent")
    for result in (f"{tmp_dir}/link", f"{tmp_dir}/parent/flights", f"file://{source}", f"file:{source}"):
        with pytest.raises(PathConflictError):
            jobs.refresh_mart(spark, "top_aircraft", {"flights": source}, result)
    assert spark.read.parquet(source).count() == rows


@pytest.mark.parametrize("wide_first", [False, True])
def test_marts_read_files_of_different_layouts(spark, tmp_dir, wide_first):
    flights, airlines, airports = golden(spark)
    wide = flights.withColumn("day_of_week", F.col("day_of_week").cast("long")).drop("tail_number")
    parts = [wide, flights] if wide_first else [flights, wide]
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(f"{tmp_dir}/part{i}")
        (file,) = glob.glob(f"{tmp_dir}/part{i}/*.parquet")
        os.makedirs(f"{tmp_dir}/flights", exist_ok=True)
        shutil.copy(file, f"{tmp_dir}/flights/{i}.parquet")
    airlines.write.parquet(f"{tmp_dir}/airlines")
    airports.write.parquet(f"{tmp_dir}/airports")
    inputs = {t: f"{tmp_dir}/{t}" for t in ("flights", "airlines", "airports")}
    both = flights.unionByName(flights.withColumn("tail_number", F.lit(None).cast("string")))
    tables = {"flights": both, "airlines": airlines, "airports": airports}
    written = jobs.refresh_marts(spark, inputs, {n: f"{tmp_dir}/out/{n}" for n in jobs.MARTS})
    for name, mart in written.items():
        same_rows(mart.collect(), jobs.MARTS[name].build(tables).collect())


def test_paths_follow_the_default_file_system(spark):
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    before = settings.get("fs.defaultFS")
    assert qualified_path(spark, "/some/folder") == "file:/some/folder"
    settings.set("fs.defaultFS", "hdfs://localhost:9")
    try:
        assert qualified_path(spark, "/some/folder") == "hdfs://localhost:9/some/folder"
        assert qualified_path(spark, "file:/some/folder") == "file:/some/folder"
    finally:
        settings.set("fs.defaultFS", before)
