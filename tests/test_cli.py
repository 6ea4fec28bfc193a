import pytest

from contrail import cli


def test_cli_runs_a_query_into_a_folder(spark, sf0001, tmp_dir):
    out = f"{tmp_dir}/route_traffic"
    cli.main(["route_traffic", "--data", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == cli.available()["route_traffic"](spark, sf0001).count()


def test_cli_lists_every_query(capsys):
    cli.main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert len(listed) == len(cli.available())


def test_mart_job_command_line_writes_all_marts(spark, sf0001, tmp_dir, capsys):
    from contrail.plans import jobs

    jobs.main(
        [
            "all",
            "--flights", f"{sf0001}/flights.parquet",
            "--airlines", f"{sf0001}/airlines.parquet",
            "--airports", f"{sf0001}/airports.parquet",
            "--result-root", f"{tmp_dir}/marts",
        ]
    )
    printed = capsys.readouterr().out
    for name in jobs.MARTS:
        assert name in printed
        assert spark.read.parquet(f"{tmp_dir}/marts/{name}").count() >= 0
    jobs.main(["top_aircraft", "--flights", f"{sf0001}/flights.parquet", "--result", f"{tmp_dir}/one"])
    assert spark.read.parquet(f"{tmp_dir}/one").count() == 10


def test_all_marts_need_every_table(sf0001, tmp_dir, capsys):
    from contrail.plans import jobs

    with pytest.raises(SystemExit):
        jobs.main(["all", "--flights", f"{sf0001}/flights.parquet", "--result-root", tmp_dir])
    assert "--airlines" in capsys.readouterr().err
