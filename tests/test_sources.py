"""Test CSV exports, stored tables, the run log and scratch space."""

import csv
import gzip
import random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.analysis.csv_types import infer_types
from pricewright.errors import InputError, SettingsError, StateError
from pricewright.operators.screening import IS_MALFORMED_LINE
from pricewright.session import session_defaults
from pricewright.sources import csv_exports, files, scratch, stored
from pricewright.sources.run_log import Run, RunLog, get_run_parameter
from pricewright.sources.scratch import (
    checkpoint_folder,
    materialize,
    materialized,
    scratch_path,
    short_lived_scratch,
)
from pricewright.sources.stored import PARTS_PER_TIER, CommitLog, StoredTable
from pricewright.sources.tables import create_local_table


def read(
    spark, folder, schema="name string, year double", multi_line=False
) -> list[tuple]:
    with csv_exports.open_exports(spark, str(folder), multi_line=multi_line) as exports:
        df = exports.rows(StructType.fromDDL(schema)).withColumn(
            IS_MALFORMED_LINE, F.col(IS_MALFORMED_LINE).isNotNull()
        )
        return sorted(
            map(tuple, df.drop(csv_exports.LINE).collect()), key=lambda row: row[2]
        )


def test_rows_are_numbered_in_file_order_across_splits(spark, either_size, tmp_path):
    row_counts = {"B.csv": 300, "a b+%41/é.csv": 4000, "c.csv": 900}
    for name, count in row_counts.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(
            "\n" * 7000
            + "year,name\n"
            + "".join(f"{i},{name}\n\n" for i in range(count))
        )
    lines = [(name, i) for name, count in row_counts.items() for i in range(count)]
    assert read(spark, tmp_path) == [
        (name, i, row_id, False, name, i) for row_id, (name, i) in enumerate(lines)
    ]


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    # Some of these lines are deliberately malformed.
    text = '\ufeffname,extra,year\r\n"x, ""y""",1,"2e3"\r\n"NA"\r\nz,1,2,\r\n"z,1,2\r\n'
    (tmp_path / "a.csv").write_bytes(text.encode())
    (tmp_path / "b.csv.gz").write_bytes(gzip.compress(b"year\n 7 \nyear\n12d"))
    assert [row[3:] for row in read(spark, tmp_path)] == [
        (False, 'x, "y"', 2000),
        (False, None, None),
        (True, None, None),
        (True, None, None),
        (False, None, 7),
        (True, None, None),
        (True, None, None),
    ]


def test_carriage_return_in_field_does_not_end_line(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'name,year\r\n"x\ry",1\r\n\r\nz,2\r\n')
    assert [row[2:] for row in read(spark, tmp_path)] == [
        (0, False, "x\ry", 1),
        (1, False, "z", 2),
    ]


def test_multiline_records_can_span_splits(spark, either_size, tmp_path):
    rng = random.Random(1)
    fragments = ["\n", "\n", '"', ",", "name,year", "x" * 40, "\r\n"]
    names = [
        "a" + "".join(rng.choices(fragments, k=rng.randint(0, 5))) for _ in range(900)
    ]
    names[400] = "a line that fills several splits\n" * 700
    for file_name, names_in_file in {
        "a.csv": names[:600],
        "b.csv": names[600:],
    }.items():
        with open(tmp_path / file_name, "w", newline="") as file:
            csv.writer(file).writerows(
                [("name", "year"), *[(name, 7) for name in names_in_file]]
            )
    # A quote inside an unquoted field is literal. An unterminated quote corrupts only the rest of its own file.
    (tmp_path / "a0.csv").write_text('name,year\n15" rims,1\n"open,2\nlost,3\n')
    expected = [(False, name, 7) for name in names]
    expected[600:600] = [(False, '15" rims', 1), (True, None, None)]
    actual = read(spark, tmp_path, multi_line=True)
    assert [row[2:] for row in actual] == [(i, *row) for i, row in enumerate(expected)]


@pytest.mark.parametrize("name", ["_b.csv", "june/_b.csv", "_june/b.csv", ".b.csv"])
def test_export_hidden_from_spark_raises_error_with_path(spark, tmp_path, name):
    for path in (tmp_path / "a.csv", tmp_path / "_SUCCESS", tmp_path / name):
        path.parent.mkdir(exist_ok=True)
        path.write_text("name\nx\n")
    for reader in (read, csv_exports.stream_lines):
        with pytest.raises(InputError, match=r"rename [^,]*(b\.csv|_june)$"):
            reader(spark, str(tmp_path))


def test_csv_lines_are_not_sorted_or_materialized(
    spark, exports_dir, monkeypatch, capsys
):
    writes, original_write = [], scratch.write_folder

    def spy_write(df, path: str) -> None:
        df.explain()
        original_write(df, path)
        writes.append((path, spark.read.parquet(path).count()))

    monkeypatch.setattr(scratch, "write_folder", spy_write)
    assert len(read(spark, exports_dir)) == 104
    assert [(files.exists(spark, path), count) for path, count in writes] == [
        (False, 1)
    ]
    _, aggregate_node, child_plan = capsys.readouterr().out.partition("HashAggregate")
    assert aggregate_node and "Sort" not in child_plan


def test_reads_single_file_with_integers_and_booleans(spark, tmp_path):
    (tmp_path / "one.csv").write_text("count,checked\n3,TRUE\n3.5,true\n4,yes\n")
    assert read(spark, tmp_path / "one.csv", "count bigint, checked boolean") == [
        ("one.csv", 0, 0, False, 3, True),
        ("one.csv", 1, 1, True, None, None),
        ("one.csv", 2, 2, True, None, None),
    ]


def test_infers_schema_for_extra_columns_common_to_all_exports(spark, tmp_path):
    # The first file deliberately repeats its header, which must not cause numeric columns to be inferred as strings.
    header = "id,year,seller,photos,checked,blank,,only_here\n"
    (tmp_path / "a.csv").write_text(
        f"{header}1,2001,7,3,True,,x,x\n{header}2,2002,8,NA,,,x,x\n"
    )
    (tmp_path / "b.csv").write_text(
        "blank,checked,,photos,seller,id\n,false,x,2.5,Dealer,3\n"
    )
    declared_schema = StructType.fromDDL("year double")
    with csv_exports.open_exports(spark, str(tmp_path)) as exports:
        schema = exports.with_further_columns(declared_schema, ignore=["id"])
    assert schema == StructType.fromDDL(
        "year double, seller string, photos double, checked boolean, blank double"
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert read(spark, tmp_path) == []


def test_types_are_inferred_from_all_values(spark):
    lines = [
        "whole,gap,too_long,flag,flag_gap,date,none",
        " 1 ,1,9223372036854775808,True,true,2024-01-01",
        "-2,NA,1,FALSE,,2024-01-02",
        "broken,line,with,far,too,many,fields,in it",
    ]
    schema = "file_name string, line_no bigint, line_text string"
    archive_df = create_local_table(
        spark, [("export.csv", *line) for line in enumerate(lines)], schema
    )
    inferred = infer_types(archive_df).sort("column_index").toArrow().to_pydict()
    assert inferred["inferred_type"] == [
        "long",
        "double",
        "double",
        "boolean",
        "string",
        "string",
        "double",
    ]
    assert (inferred["data_rows"], inferred["missing_rows"]) == (
        [2] * 7,
        [0, 1, 0, 0, 1, 0, 2],
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(StateError):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(100).selectExpr("if(id < 99, id, raise_error('lost')) as id")
        )
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).read().count() == 5
    assert table.read(version=1).count() == 3


def test_compacts_parts_and_ignores_replayed_batches(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        merge=lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
    )
    for batch_id in [0, 0, *range(1, PARTS_PER_TIER + 2), 3]:
        table.add(
            create_local_table(
                spark,
                [("all", 1), (f"batch {batch_id}", 1)],
                "key string, total bigint",
            ),
            batch_id,
        )
    totals = dict(table.read().collect())
    assert (
        totals.pop("all") == len(totals) == sum(totals.values()) == PARTS_PER_TIER + 2
    )
    # The first eight parts were compacted into one.
    assert len(table.paths()) == 3


def test_compaction_skips_large_parts_of_append_only_table(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(stored, "PARTS_PER_TIER", 2)
    monkeypatch.setattr(stored, "FINAL_PART_BYTES", 10_000)
    table = StoredTable(spark, str(tmp_path))
    (large_part_path,) = table.add(spark.range(10_000)).paths()
    for _ in range(4):
        table.add(spark.range(1))
    assert (table.paths()[0], len(table.paths()), table.read().count()) == (
        large_part_path,
        2,
        10_004,
    )


def test_commit_log_rejects_stale_writer(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    assert [log.append({"entry": i}) for i in range(5)] == [1, 2, 3, 4, 5]
    with pytest.raises(StateError, match="someone else"):
        log.append({"entry": "stale"}, after=4)
    assert log.read() == {"entry": 4}


def test_run_log_upserts_by_run_id(spark, tmp_path):
    log = RunLog(spark, str(tmp_path))
    log.record([Run("a").record({"alpha": "1"}, mse=1.0), Run("b").record({}, mse=2.0)])
    log.record([Run("a", "retry").record({"alpha": "2"}, mse=3.0)])
    runs_df = (
        log.read()
        .sort("run_id")
        .select("run_id", "experiment", get_run_parameter("alpha"), "mse")
    )
    assert runs_df.collect() == [("a", "retry", "2", 3.0), ("b", None, None, 2.0)]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert scratch_path(spark, "test").startswith(checkpoint_folder(spark))
    assert scratch_path(spark, "test") != scratch_path(spark, "test")


def test_short_lived_scratch_deletes_only_files_created_in_scope(spark):
    outer_df = materialize(spark.range(3))
    with short_lived_scratch(spark):
        temp_file, *_ = materialize(spark.range(3)).inputFiles()
        assert files.is_file(spark, temp_file)
    assert not files.is_file(spark, temp_file)
    assert outer_df.count() == 3


def test_materialized_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), materialized(spark.range(3)) as df:
        path, *_ = df.inputFiles()
        assert files.is_file(spark, path)
        raise ZeroDivisionError
    assert not files.is_file(spark, path)


def test_rolling_checkpoint_deletes_previous_checkpoint(spark):
    checkpoint = scratch.RollingCheckpoint(spark)
    first_df = checkpoint.replace(spark.range(3))
    second_df = checkpoint.replace(first_df.selectExpr("id + 1 as id"))
    assert not files.is_file(spark, first_df.inputFiles()[0])
    assert sorted(second_df.collect()) == [(1,), (2,), (3,)]


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {"pricewright.test": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("pricewright.test") == "on"
    assert spark.conf.get("pricewright.test", None) is None
