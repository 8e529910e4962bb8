"""Timing-log reports against reference SQL, and reading a folder of log files."""

from __future__ import annotations

import gzip
import os
import tempfile

from conftest import assert_same_rows, duck_rows, spark_rows
from gridlens.functions.labels import file_tag, normalize_label
from gridlens.operators.perf import run_log_summary
from gridlens.plans import performance
from gridlens.plans import performance_sql as sql
from gridlens.sources.run_logs import read_run_logs, unread_files


def test_summary_matches_reference_sql(spark, odd_dir):
    assert_same_rows(
        spark_rows(performance.performance_summary(spark, odd_dir)),
        duck_rows(odd_dir, sql.PERFORMANCE_SUMMARY),
        ordered=True,
    )


def test_dataframe_scaling_matches_reference_sql(spark, odd_dir):
    assert_same_rows(
        spark_rows(performance.performance_dataframe_scaling(spark, odd_dir)),
        duck_rows(odd_dir, sql.PERFORMANCE_DATAFRAME_SCALING),
        ordered=True,
    )


def test_labels_and_file_tags(spark):
    df = spark.createDataFrame(
        [(" Dataframe\t", "runs/a_b/query_exec_log_2_rdd_workers_Csv.csv"),
         ("SparkSQL", "query_exec_log_4_dataframe.csv"),
         ("\tRDD ", "x/query_exec_log_3_sparkSQL_workers_PARQUET.csv")],
        "label string, path string",
    )
    rows = df.select(normalize_label(df.label).alias("l"), file_tag(df.path).alias("f")).collect()
    assert [(r.l, r.f) for r in rows] == [("dataframe", "csv"), ("sparksql", "dataframe"), ("rdd", "parquet")]


def test_log_folder_is_read_as_one_table_and_bad_files_reported(spark):
    folder = tempfile.mkdtemp(prefix="logs-")
    os.makedirs(f"{folder}/sweep-1")
    header = "query_name,query_type,execution_time_sec,num_executors\n"
    with open(f"{folder}/sweep-1/query_exec_log_2_dataframe_workers_CSV.csv", "w") as f:
        f.write(header + "query1,DataFrame,0.25,2\nquery1, dataframe ,0.35,2\nquery2,DataFrame,,2\n")
    with open(f"{folder}/query_exec_log_3_rdd_workers_Avro.csv", "w") as f:
        f.write(header + "query3,RDD,1.5,3\n")
    # Made-up broken files: one with other columns, one that is not text at all.
    with open(f"{folder}/query_exec_log_4_rdd_workers_Avro.csv", "w") as f:
        f.write("a,b\n1,2\n")
    with open(f"{folder}/query_exec_log_5_rdd_workers_Avro.csv", "wb") as f:
        f.write(gzip.compress(b"query1,RDD,1.0,5\n")[:12])
    logs = read_run_logs(spark, folder)
    summary = {(r.style, r.format, r.query, r.num_executors): (r.mean_seconds, r.runs)
               for r in run_log_summary(logs).collect()}
    assert summary == {("dataframe", "csv", "query1", 2): (0.3, 2), ("rdd", "avro", "query3", 3): (1.5, 1)}
    skipped = sorted(os.path.basename(r.file_name) for r in unread_files(spark, folder, logs).collect())
    assert skipped == ["query_exec_log_4_rdd_workers_Avro.csv", "query_exec_log_5_rdd_workers_Avro.csv"]
