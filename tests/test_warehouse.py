from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from portledger.session import run_concurrently
from portledger.sources.files import Folder, OutputFolder
from portledger.sources.scratch import (
    SHARED_FOLDER_SETTING,
    save,
    scratch_scope,
    get_shared_folder,
)
from portledger.sources.warehouse import ConflictError, Warehouse
from portledger.tables import Table
from tests.support import assert_rows_equal, frame, january

NOTES = Table("notes", {"note": "string", "written": "date"})
COPIES = Table("copies", NOTES.types)


def notes(spark, *days):
    return frame(
        spark,
        "note, written date",
        [(f"of {day}", day and january(day)) for day in days],
    )


def list_day_partitions(root) -> set[str]:
    return {folder.name for folder in Path(root).glob("notes/*/day=2*")}


def test_unwritten_table_reads_as_empty(warehouse):
    assert warehouse.read(NOTES).dtypes == list(NOTES.types.items())
    assert warehouse.read(NOTES).isEmpty() and not warehouse.holds(NOTES)


def test_step_commits_outputs_atomically(spark, warehouse):
    warehouse.full_refresh(NOTES, notes(spark, 1))
    with pytest.raises(ZeroDivisionError), warehouse.step("second") as step:
        step.replace(NOTES, notes(spark, 2))
        step.append(COPIES, notes(spark, 2))
        assert_rows_equal(warehouse.read(NOTES), notes(spark, 1))
        raise ZeroDivisionError

    resumed = Warehouse(spark, warehouse.root)
    assert_rows_equal(resumed.read(NOTES), notes(spark, 1))
    assert resumed.read(COPIES).isEmpty() and not resumed.finished_steps()
    assert len(resumed.retired_folders()) == 2


def test_full_refresh_from_same_table_preserves_previous_snapshot(spark, warehouse):
    snapshot_df = warehouse.full_refresh(NOTES, notes(spark, 1, 2))
    warehouse.full_refresh(
        NOTES, snapshot_df.filter("note = 'of 2'").select("written", "note")
    )
    assert_rows_equal(warehouse.read(NOTES), notes(spark, 2))
    assert_rows_equal(snapshot_df, notes(spark, 1, 2))


def test_concurrent_appends_both_commit(spark, warehouse):
    with warehouse.step("slow") as slow_step:
        slow_step.append(NOTES, notes(spark, 1))
        with Warehouse(spark, warehouse.root).step("quick") as quick_step:
            quick_step.append(NOTES, notes(spark, 2))
    assert_rows_equal(warehouse.read(NOTES), notes(spark, 1, 2))
    assert warehouse.finished_steps() == {"slow", "quick"}


def test_stale_overwrite_and_duplicate_commit_raise_conflict_error(spark, warehouse):
    with pytest.raises(ConflictError), warehouse.step() as slow_step:
        slow_step.replace(NOTES, notes(spark, 1))
        with warehouse.step("quick") as quick_step:
            quick_step.replace(NOTES, notes(spark, 2))
    with pytest.raises(ConflictError), warehouse.step("quick") as duplicate_step:
        duplicate_step.append(NOTES, notes(spark, 2))
    assert_rows_equal(warehouse.read(NOTES), notes(spark, 2))


def test_journal_write_retries_on_top_of_concurrent_entry(warehouse):
    concurrent_entry_path = Path(warehouse.root, "journal", "0000000001.json")

    def update_with_conflict(entry):
        concurrent_entry_path.parent.mkdir(parents=True, exist_ok=True)
        concurrent_entry_path.write_text('{"number": 1, "finished": ["theirs"]}')
        entry.finished.append("ours")

    warehouse.journal.add(update_with_conflict)
    assert warehouse.journal.latest().finished == ["theirs", "ours"]
    assert warehouse.journal.superseded() == [str(concurrent_entry_path)]


def test_purge_deletes_current_run_partitions_and_retires_earlier_ones(
    spark, warehouse, tmp_path
):
    existing_path = str(tmp_path / "existing")
    notes(spark, 1, 2).write.parquet(existing_path)
    warehouse.adopt({NOTES: existing_path})
    with warehouse.step() as step:
        step.append_by_day(NOTES, notes(spark, 3, None), col("written"))
        step.drop_days(NOTES, lambda day: day < january(2))
    assert list_day_partitions(warehouse.root) == {"day=2024-01-02", "day=2024-01-03"}
    assert_rows_equal(spark.read.parquet(existing_path), notes(spark, 1, 2))

    next_run = Warehouse(spark, warehouse.root)
    with next_run.step() as step:
        step.drop_days(NOTES, lambda day: day < january(3))
    assert_rows_equal(next_run.read(NOTES), notes(spark, 3, None))
    assert [Path(folder).name for folder in next_run.retired_folders()] == [
        "day=2024-01-02"
    ]
    assert "day=2024-01-02" in list_day_partitions(warehouse.root)


def test_files_outside_output_folder_cannot_be_overwritten_or_deleted(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("entry", "é")
    with pytest.raises(FileExistsError):
        folder.publish_text("entry", "other")
    with pytest.raises(ValueError):
        OutputFolder(spark, str(tmp_path), "own").discard("../entry")
    assert folder.names() == ["entry"] and folder.read_text("entry") == "é"


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            SHARED_FOLDER_SETTING: str(tmp_path),
        }
    )
    (tmp_path / "somebody-elses").mkdir()
    with scratch_scope():
        (saved_df,) = run_concurrently(spark, lambda: save(spark.range(10)))
        assert (saved_df.count(), len(list(tmp_path.iterdir()))) == (10, 2)
    assert [folder.name for folder in tmp_path.iterdir()] == ["somebody-elses"]


def test_shared_folder_setting_is_required_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(mock_spark)
