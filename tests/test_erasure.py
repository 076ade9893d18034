"""Erasing members: the account against SQL, files left alone, and a run that breaks off."""

import pytest

from tessera.plans import erasure
from tests.compare import assert_same_rows, duck_frame, spark_frame


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_account_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(spark_frame(erasure.member_erasure(spark, folder)), duck_frame(erasure.MEMBER_ERASURE_SQL, folder))


def _rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table.name).drop("file_part").collect())


def test_a_broken_off_erasure_is_finished_by_the_next(spark, monkeypatch):
    rows = [(i % 40, f"line {i}") for i in range(400)] + [(7, f"more {i}") for i in range(300)]
    made = spark.createDataFrame(rows, "user_id long, line string")
    table = erasure.store_member_table(made, "user_id", "erased_twice", files=8)
    first_files = set(spark.table(table.name).inputFiles())
    assert len(first_files) == 8

    relocate, moved = erasure._relocate, []

    def breaks_off(*args):
        if moved:
            raise InterruptedError
        moved.append(args)
        relocate(*args)

    monkeypatch.setattr(erasure, "_relocate", breaks_off)
    with pytest.raises(InterruptedError):
        erasure.erase_members(spark, table, [7, 7, 99])
    monkeypatch.undo()
    spark.catalog.refreshTable(table.name)
    kept = sorted(r for r in rows if r[0] != 7)
    assert [r for r in _rows(spark, table) if r[0] != 7] == kept

    erasure.erase_members(spark, table, [7, 99])
    assert _rows(spark, table) == kept
    files = set(spark.table(table.name).inputFiles())
    assert files & first_files and not first_files <= files
    folders = [
        (version, part) for version in erasure.folder_names(spark, table.root)
        for part in erasure.folder_names(spark, f"{table.root}/{version}") if part.startswith("file_part=")
    ]
    assert len(folders) == len(files)
    erasure.erase_members(spark, table, [7])
    assert set(spark.table(table.name).inputFiles()) == files
