"""Ingestion of source CSV files into the raw table."""

from __future__ import annotations

import os
import tempfile

from conftest import assert_same_rows, spark_rows
from gridlens.sources.ingest import ingest_csv, ingest_mixed_layouts, lines_of_files, raw_column_name, text_of_files
from gridlens.sources.text_files import with_layout

HEADERS = [
    "Datetime (UTC)", "Country", "Zone Id", "Carbon intensity gCO₂eq/kWh (direct)",
    "Carbon-free energy percentage (CFE%)", "Renewable energy percentage (RE%)", "Data source",
]


def test_header_names_become_raw_names():
    assert [raw_column_name(h) for h in HEADERS[:5]] == [
        "Datetime__UTC_", "Country", "Zone_Id", "Carbon_intensity_gCO_eq_kWh__direct_",
        "Carbon_free_energy_percentage__CFE__",
    ]


def _write(path, header, lines):
    with open(path, "w", encoding="utf-8") as f:
        f.write(",".join(header) + "\n" + "".join(line + "\n" for line in lines))


def test_one_layout_keeps_numbers_and_notes(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    # Made-up source rows: a number, a note, a comma decimal, an empty cell and NaN text.
    _write(f"{folder}/IT_2021.csv", HEADERS, [
        "2021-01-01 00:00:00,Italy,IT-Z1,351.65,57.48,33.1,feed",
        "2021-01-01 01:00:00,Italy,IT-Z1,n/a,\"12,5\",,feed",
        "2021-01-01 02:00:00,Italy ,IT-Z1,NaN,-1.5e2,1,feed",
    ])
    rows = ingest_csv(spark, folder, HEADERS, f"{folder}/raw").orderBy("Datetime__UTC_").collect()
    assert [tuple(r.Carbon_intensity_gCO_eq_kWh__direct_) for r in rows] == [(351.65, None), (None, "n/a"), (None, "NaN")]
    assert [tuple(r.Carbon_free_energy_percentage__CFE__) for r in rows] == [(57.48, None), (None, "12,5"), (-150.0, None)]
    assert rows[2].Country == "Italy "
    assert rows[0].asDict().keys() == {"Datetime__UTC_", "Country", "Carbon_intensity_gCO_eq_kWh__direct_",
                                       "Carbon_free_energy_percentage__CFE__"}


def test_two_layouts_merge_by_meaning(spark):
    folder = tempfile.mkdtemp(prefix="mixed-")
    os.makedirs(f"{folder}/b")
    _write(f"{folder}/a.csv", HEADERS, ["2021-01-01 00:00:00,Italy,IT-Z1,300.5,40,1,x"])
    _write(f"{folder}/b/b.csv", ["zone_id", "cfe_percent", "datetime_utc", "country", "carbon_intensity_direct"],
           ["SE-Z1,99.5,2021-01-01 00:00:00,Sweden,12.25"])
    headers = {os.path.basename(r.source_file): r.header for r in with_layout(text_of_files(spark, folder), []).collect()}
    assert headers["b.csv"].startswith("zone_id,")
    aliases = {"zone_id": "Zone_Id", "cfe_percent": "Carbon_free_energy_percentage__CFE__",
               "datetime_utc": "Datetime__UTC_", "country": "Country",
               "carbon_intensity_direct": "Carbon_intensity_gCO_eq_kWh__direct_"}
    got = ingest_mixed_layouts(spark, folder, f"{folder}/raw", aliases=aliases)
    assert sorted((r.Country, r.Carbon_intensity_gCO_eq_kWh__direct_.member0,
                   r.Carbon_free_energy_percentage__CFE__.member0) for r in got.collect()) == [
        ("Italy", 300.5, 40.0), ("Sweden", 12.25, 99.5)]


def test_large_files_are_read_in_parts_by_their_own_header(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    # Made-up rows; the second file starts with a blank line, ends its lines in CRLF and repeats its header as a record.
    _write(f"{folder}/a.csv", HEADERS, [f"2021-01-01 00:00:00,Italy,IT-Z1,{i},40,1,x" for i in range(3000)])
    other = "Country,Carbon-free energy percentage (CFE%),Datetime (UTC),Carbon intensity gCO₂eq/kWh (direct)"
    with open(f"{folder}/b.csv", "w", encoding="utf-8", newline="") as f:
        f.write("\r\n" + f"{other}\r\n" + "".join(f"Sweden,{i},2021-01-01 00:00:00,7\r\n" for i in range(3000)) + other)
    most = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        assert lines_of_files(spark, folder).select("source_file", "block").distinct().count() > 10
        got = ingest_mixed_layouts(spark, folder, f"{folder}/raw").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", most)
    values = lambda country, column: sorted(r[column].member0 for r in got if r.Country == country)
    assert values("Italy", "Carbon_intensity_gCO_eq_kWh__direct_") == list(range(3000))
    assert values("Sweden", "Carbon_free_energy_percentage__CFE__") == list(range(3000))
    assert [r.Datetime__UTC_ for r in got if r.Country == "Country"] == ["Datetime (UTC)"]
    assert len(got) == 6001
