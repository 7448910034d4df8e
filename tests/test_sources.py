"""Readers and writers: city-list CSV, Silver CSV round trip, Bronze JSON.

Every row here is made up for the test, including deliberately odd text."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stormledger.operators.flatten import silver_from_bronze
from stormledger.schemas import SILVER
from stormledger.sources import files
from stormledger.sources.locations import import_city_lists, read_locations

HEADER = "lng,city,population,lat,extra_note\n"
ROWS = [
    '-5.5,"Alder",1200,34.25,first\n',
    '2.0,"Bréval ",,31.5,\n',
    '3.0,"Cove\t",7,35.5,"with, comma"\n',
    '4.0,NA,,36.0,\n',
    '5.0,"O’Hara",,,"quote ""x"""\n',
]


def test_reads_by_header_name_and_keeps_text(spark, tmp_path):
    p = tmp_path / "cities.csv"
    p.write_text(HEADER + "".join(ROWS), encoding="utf-8")
    df = read_locations(spark, str(p))
    assert df.columns[:4] == ["city", "lat", "lng", "population"] and "extra_note" in df.columns
    rows = {r.city: r for r in df.collect()}
    assert set(rows) == {"Alder", "Bréval ", "Cove\t", "NA", "O’Hara"}
    assert rows["Alder"].lat == 34.25 and rows["Alder"].lng == -5.5 and rows["Alder"].population == 1200
    assert rows["NA"].population is None and rows["O’Hara"].lat is None
    assert rows["Cove\t"].extra_note == "with, comma"


def test_missing_required_column_is_named(spark, tmp_path):
    p = tmp_path / "cities.csv"
    p.write_text("city,lat\nAlder,1.0\n", encoding="utf-8")
    with pytest.raises(ValueError, match="city, lat, lng"):
        read_locations(spark, str(p))


def test_missing_file_is_an_error(spark, tmp_path):
    with pytest.raises(Exception):
        read_locations(spark, str(tmp_path / "absent.csv"))


def test_latin1_file_reads_like_utf8(spark, tmp_path):
    text = "city,lat,lng,admin_name\nBréval,1.0,2.0,Île\nSão Tomé,3.0,4.0,\nPlain,5.0,6.0,x\n"
    (tmp_path / "a").mkdir()
    (tmp_path / "b").mkdir()
    (tmp_path / "a" / "c.csv").write_bytes(text.encode("latin-1"))
    (tmp_path / "b" / "c.csv").write_bytes(text.encode("utf-8"))
    latin = sorted(tuple(r) for r in read_locations(spark, str(tmp_path / "a")).collect())
    utf8 = sorted(tuple(r) for r in read_locations(spark, str(tmp_path / "b")).collect())
    assert latin == utf8
    assert not any("�" in (r[0] or "") for r in latin)


def test_encoding_is_decided_per_file(spark, tmp_path):
    d = tmp_path / "mixed"
    d.mkdir()
    (d / "1.csv").write_bytes("city,lat,lng\nBréval,1.0,2.0\n".encode("latin-1"))
    (d / "2.csv").write_bytes("city,lat,lng\nCôte,3.0,4.0\n".encode("utf-8"))
    assert sorted(r.city for r in read_locations(spark, str(d)).collect()) == ["Bréval", "Côte"]


def test_quoted_line_ends_spaces_in_names_and_many_files(spark, tmp_path):
    for i in range(300):
        text = f'lng,note,lat,city\n{i},"a\nb ""{i}""\r\nc",1.5,"Côte {i}"\n'
        (tmp_path / f"list {i} é%20.csv").write_bytes(text.encode("latin-1" if i % 2 else "utf-8"))
    (tmp_path / "broken one.csv").write_text("city,lat\nAlder,1.0\n")
    (tmp_path / "no header.csv").write_text("\n")
    records, aside = import_city_lists(spark, str(tmp_path))
    found = sorted((r.lng, r.city, r.note, r.encoding) for r in records.collect())
    assert found == [(i, f"Côte {i}", f'a\nb "{i}"\r\nc', "latin-1" if i % 2 else "utf-8") for i in range(300)]
    assert sorted(r.missing for r in aside.collect()) == [["city", "lat", "lng"], ["lng"]]


def test_silver_csv_round_trip_is_exact(spark, tmp_path):
    ts = dt.datetime(2025, 3, 1, 6, 0, 0, 123456)
    rows = [
        ("  Alder\t", 34.123456789, -5.0, dt.date(2025, 3, 1), 0.1 + 0.2, -1.5, 1e-7, 55.9, 12.0, 99.99, 61, ts),
        ('Co"ve, Nord', 1.0, 2.0, dt.date(2025, 3, 2), float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0, None, ts),
        ("Bréval", -0.5, 0.25, dt.date(2025, 3, 3), 24.96, 39.96, 40.0, 50.0, 0.0, 0.0, 3, ts),
        ("", 0.0, 0.0, dt.date(2025, 3, 4), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, ts),
        (None, 0.0, 0.0, dt.date(2025, 3, 4), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 1, ts),
    ]
    df = spark.createDataFrame(rows, SILVER)
    path = str(tmp_path / "silver_csv")
    files.write_silver_csv(df, path)
    back = files.read_silver_csv(spark, path)
    assert back.schema == SILVER
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_csv_layers_are_small_and_cut_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(files, "CSV_FILE_ROWS", 4000)
    day = "make_date(2025, 1, 1 + cast(id % 28 as int))"
    df = spark.range(0, 10000, 1, 1).selectExpr("concat('City ', id % 50) city", f"{day} date", "id % 40 / 10 rain", "timestamp_ntz'2025-01-01 06:00:00' at")
    path = tmp_path / "layer"
    files.write_csv(df, str(path))
    written = [f.stat().st_size for f in path.glob("part-*")]
    text = df.selectExpr("sum(length(concat_ws(',', *)) + 1)").first()[0]
    assert len(written) == 3 and 4 * sum(written) < text
    back = spark.read.schema(df.schema).options(**files.CSV_READ_OPTIONS).csv(str(path))
    assert sorted(back.collect()) == sorted(df.collect())


def test_bronze_json_lines_round_trip(spark, tmp_path):
    body = {"latitude": 1.0, "daily": {"time": ["2025-01-01", "2025-01-02"],
            "temperature_2m_max": [12.5, "n/a"], "weather_code": [3]}}
    text = json.dumps(body)
    rec = spark.createDataFrame(
        [(1, "Alder", 1.0, 2.0, None, dt.datetime(2025, 1, 1, 6, 0, 0, 5), 2, text)],
        "response_id long, city string, lat double, lng double, admin_name string,"
        " extracted_at timestamp_ntz, n_days int, raw_response string",
    )
    path = str(tmp_path / "bronze")
    files.write_bronze(rec, path)
    lines = spark.read.schema(files.BRONZE_LINE).json(path).first()
    assert lines.raw_response == text and lines.extracted_at == "2025-01-01T06:00:00.000005"
    silver = silver_from_bronze(files.read_bronze(spark, path)).orderBy("date").collect()
    assert [(r.date.day, r.temperature_max, r.weather_code) for r in silver] == [(1, 12.5, 3), (2, 0.0, None)]
