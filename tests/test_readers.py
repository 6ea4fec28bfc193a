import pandas as pd
import pytest

from contrail.schemas import FLIGHT_COLUMNS
from contrail.sources.tables import SchemaError, read_airports, read_flights


def _write(spark, tmp_dir, name, pdf, schema=None):
    path = f"{tmp_dir}/{name}"
    spark.createDataFrame(pdf, schema=schema).write.mode("overwrite").parquet(path)
    return path


def test_upper_case_names_and_wide_integers(spark, tmp_dir):
    pdf = pd.DataFrame(
        {
            "YEAR": pd.Series([2025, 2025], dtype="int64"),
            "Tail_Number": ["N1", " n1 "],
            "DISTANCE": pd.Series([300, 2_000_000_000], dtype="int64"),
            "AIR_TIME": pd.Series([10, 20], dtype="int32"),
            "extra": ["x", "y"],
        }
    )
    df = read_flights(spark, _write(spark, tmp_dir, "f", pdf))
    assert df.columns == FLIGHT_COLUMNS
    rows = df.select("year", "tail_number", "distance", "air_time", "month").orderBy("distance").collect()
    assert [tuple(r) for r in rows] == [(2025, "N1", 300, 10.0, None), (2025, " n1 ", 2_000_000_000, 20.0, None)]
    assert dict(df.dtypes)["year"] == "int" and dict(df.dtypes)["air_time"] == "double"


@pytest.mark.parametrize(
    "column, values",
    [
        ("year", pd.Series([2025.0, 2025.5])),
        ("distance", pd.Series([1, 3_000_000_000], dtype="int64")),
        ("month", pd.Series(["1", "Jan"])),
        ("departure_delay", pd.Series(["1.5", "late"])),
    ],
)
def test_values_that_do_not_fit_fail(spark, tmp_dir, column, values):
    path = _write(spark, tmp_dir, "bad", pd.DataFrame({column: values}))
    with pytest.raises(Exception) as err:
        read_flights(spark, path).collect()
    assert column in str(err.value)


def test_numeric_text_is_accepted(spark, tmp_dir):
    pdf = pd.DataFrame({"month": ["7", None], "departure_delay": ["-3.5", None]})
    df = read_flights(spark, _write(spark, tmp_dir, "t", pdf)).select("month", "departure_delay")
    assert sorted(map(tuple, df.collect()), key=repr) == sorted([(7, -3.5), (None, None)], key=repr)


def test_names_differing_only_by_case_are_rejected(spark, tmp_dir):
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        path = f"{tmp_dir}/dup"
        spark.createDataFrame([(1, 2)], "year int, YEAR int").write.parquet(path)
        with pytest.raises(SchemaError):
            read_flights(spark, path)
    finally:
        spark.conf.set("spark.sql.caseSensitive", "false")


def test_airports_widen_and_reject_text_coordinates(spark, tmp_dir):
    good = pd.DataFrame(
        {"IATA_CODE": ["AAA"], "LATITUDE": pd.Series([10.5], dtype="float32"), "LONGITUDE": [-3]}
    )
    df = read_airports(spark, _write(spark, tmp_dir, "ok", good))
    assert [tuple(r) for r in df.collect()] == [("AAA", None, None, None, None, 10.5, -3.0)]
    bad = pd.DataFrame({"iata_code": ["AAA"], "latitude": ["north"], "longitude": ["1"]})
    with pytest.raises(Exception):
        read_airports(spark, _write(spark, tmp_dir, "bad", bad)).collect()


def test_load_keeps_every_stored_row(spark, sf001):
    import duckdb

    want = duckdb.sql(f"SELECT count(*) FROM '{sf001}/flights.parquet'").fetchall()[0][0]
    assert read_flights(spark, f"{sf001}/flights.parquet").count() == want


_OLD = ("year int, tail_number string", [(2025, "N1")])
_LAYOUTS = {
    "no tail": ("year int", [(2024,)], (2024, None)),
    "wide": ("year bigint, tail_number string", [(2024, "N2")], (2024, "N2")),
    "upper case": ("TAIL_NUMBER string, YEAR int", [("N3", 2024)], (2024, "N3")),
    "upper case and wide": ("TAIL_NUMBER string, YEAR bigint", [("N4", 2024)], (2024, "N4")),
}


@pytest.mark.parametrize("other_first", [True, False])
@pytest.mark.parametrize("layout", sorted(_LAYOUTS))
def test_files_of_different_layouts_lose_no_value(spark, tmp_dir, layout, other_first):
    schema, rows, want = _LAYOUTS[layout]
    files = [_OLD, (schema, rows)]
    for number, (columns, values) in enumerate(reversed(files) if other_first else files):
        spark.createDataFrame(values, columns).coalesce(1).write.parquet(f"{tmp_dir}/t/part={number}")
    got = read_flights(spark, f"{tmp_dir}/t")
    assert got.columns == FLIGHT_COLUMNS
    rows = got.select("year", "tail_number").orderBy("year").collect()
    assert [tuple(r) for r in rows] == [want, (2025, "N1")]


@pytest.mark.parametrize("text", ["12d", "1f", "0x10", ""])
def test_text_that_only_looks_like_a_number_fails(spark, tmp_dir, text):
    path = _write(spark, tmp_dir, "t", pd.DataFrame({"departure_delay": [text]}))
    with pytest.raises(Exception, match="departure_delay"):
        read_flights(spark, path).collect()
