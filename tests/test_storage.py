import re
import shutil
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from firmmatch.jobs import upserts
from firmmatch.operators.keyed import aggregate
from firmmatch.plans.accounts import current_match_upsert
from firmmatch.session import temporary_settings
from firmmatch.sources import versioned
from firmmatch.sources.arrivals import new_batches
from firmmatch.sources.files import Location
from firmmatch.sources.output import Output
from firmmatch.sources.scratch import checkpointed, get_shared_folder, staged
from firmmatch.sources.tables import read_table
from firmmatch.sources.versioned import MergedTable, batch_label
from tests.conftest import Stopped
from tests.plans import get_final_plan
from tests.rows import (
    make_response,
    assert_rows,
    timestamp_at,
    candidate,
    write_input_file,
    frame,
    table,
    values,
)

numbers = partial(frame, "number int")


def test_interrupted_write_preserves_last_committed_version(
    spark, output, stop_before_commit
):
    with pytest.raises(FileNotFoundError):
        output.table("numbers").read()
    output.table("numbers").replace(numbers([(1,)]))
    stop_before_commit("numbers")
    with pytest.raises(Stopped):
        output.table("numbers").replace(numbers([(2,)]))
    assert_rows(output.table("numbers").read(), [(1,)])
    assert_rows(output.publish("numbers", numbers([(3,)])), [(3,)])


def test_replace_can_read_from_same_table_and_deletes_no_files(spark, output):
    numbers_table = output.table("numbers")
    numbers_table.replace(numbers([(1,)]))
    unrelated_file = Path(numbers_table.path, "notes.txt")
    unrelated_file.write_text("somebody else's file")
    original_df = numbers_table.read()
    numbers_table.replace(original_df.selectExpr("number + 1 AS number"))
    assert (values(original_df), values(output.table("numbers").read())) == (
        [(1,)],
        [(2,)],
    )
    assert unrelated_file.exists()
    assert values(spark.read.parquet(*numbers_table.superseded())) == [(1,)]


def test_labelled_append_is_idempotent(spark, output):
    for label in ("first", "second", "first"):
        output.table("numbers").append(numbers([(1,)]), label)
    assert output.table("numbers").read().count() == 2


def test_streaming_appends_are_compacted_and_open_reads_one_metadata_file(
    spark, output, monkeypatch
):
    monkeypatch.setattr(versioned, "_MAX_FOLDERS", 4)
    output.table("numbers").replace(numbers([(-1,)] * 100))
    for batch_id in range(9):
        for _ in range(2):
            output.table("numbers").append(
                numbers([(batch_id,)]), batch_label(batch_id)
            )

    opened_files = []
    original_read_text = Location.read_text
    monkeypatch.setattr(
        Location,
        "read_text",
        lambda file: opened_files.append(file) or original_read_text(file),
    )
    numbers_table = output.table("numbers")
    assert len(opened_files) == 1
    assert len(numbers_table.commits) < 4 and numbers_table.commits[0].rows == 100
    assert_rows(
        numbers_table.read(), [(-1,)] * 100 + [(batch_id,) for batch_id in range(9)]
    )


def open_totals(output: Output) -> MergedTable:
    def sum_by_key(df):
        return aggregate(df, ["key"], amount="sum(amount)")

    return MergedTable(
        output.spark, output.path("totals"), ["key"], sum_by_key, compact_every=3
    )


def test_merge_rewrites_table_only_at_compaction_interval(spark, output):
    for label in "abcdeab":
        open_totals(output).merge(
            frame("key bigint, amount bigint", [(7, 1), (7, 2)]), label
        )
    assert values(open_totals(output).read()) == [(7, 15)]
    commit_kinds = [commit.kind for commit in open_totals(output).history()]
    assert commit_kinds == ["whole", "change", "change", "change", "whole", "change"]
    assert values(output.table("totals").read()) == [(7, 12)]


def test_last_batch_replay_is_idempotent_after_superseded_folders_are_deleted(
    spark, output
):
    batch_df = frame("key bigint, amount bigint", [(7, 1)])
    totals_table = open_totals(output)
    for label in "ab":
        totals_table.merge(batch_df, label)
    totals_table.compact()
    for folder in totals_table.superseded():
        shutil.rmtree(folder)
    open_totals(output).merge(batch_df, "b")
    assert values(open_totals(output).read()) == [(7, 2)]


def test_small_merge_uses_broadcast_anti_join_instead_of_full_aggregation(
    spark, output
):
    totals_table = open_totals(output)
    totals_table.start_from(spark.range(100).selectExpr("id AS key", "1L AS amount"))
    totals_table.merge(frame("key bigint, amount bigint", [(0, 5), (100, 6)]))
    expected = [(0, 6), *((key, 1) for key in range(1, 100)), (100, 6)]
    assert_rows(totals_table.read(), expected)
    assert re.search(
        "BroadcastHashJoin .* LeftAnti", get_final_plan(totals_table.read())
    )
    totals_table.compact()
    assert_rows(output.table("totals").read(), expected)


def test_late_update_does_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, output
):
    directory_df = table(
        "company_directory", {"duns": "kept"}, {"duns": "edited"}, {"duns": "gone"}
    )
    newer_updates_df = table(
        "directory_updates",
        {"duns": "edited", "name": None, "changed_at": timestamp_at(2)},
        {"duns": "gone", "is_delete": True, "changed_at": timestamp_at(2)},
    )
    late_updates_df = table(
        "directory_updates",
        *(
            {"update_id": 7 + n, "duns": duns, "name": "Late"}
            for n, duns in enumerate(("edited", "gone", "new"))
        ),
    )
    upserts.merge_directory_updates(directory_df, {"monday": newer_updates_df}, output)
    merged_df = upserts.merge_directory_updates(
        directory_df, {"tuesday": late_updates_df, "again": late_updates_df}, output
    )
    assert_rows(
        merged_df,
        [("kept", "Acme Ltd"), ("edited", None), ("new", "Late")],
        "duns",
        "name",
    )


def test_failed_fetch_does_not_overwrite_existing_block(spark, output):
    block_key = {"duns": "a", "block_id": "x"}
    batches = {
        "good": table("data_blocks", {**block_key, "payload": "kept"}),
        "failed": table(
            "data_blocks", {**block_key, "fetch_id": 2, "fetched_at": timestamp_at(1)}
        ),
    }
    assert_rows(
        upserts.merge_data_blocks(batches, output),
        [("a", "x", "kept", 1, timestamp_at(0))],
    )


@pytest.mark.parametrize("files", [1, 2, 4])
def test_batches_contain_each_row_exactly_once(spark, tmp_path, files):
    for file_index in range(files):
        write_input_file(
            tmp_path, "company_records", *({"source_id": file_index} for _ in range(5))
        )
    with new_batches(
        spark, str(tmp_path), "company_records", Output(spark), 3
    ) as batches:
        batch_rows = [values(batch_df) for batch_df in batches.values()]
    assert sum(map(bool, batch_rows)) >= 2
    assert_rows(
        read_table(spark, str(tmp_path), "company_records"), sum(batch_rows, [])
    )
    with new_batches(
        spark, str(tmp_path), "company_records", Output(spark), 3
    ) as rerun_batches:
        assert list(rerun_batches) == list(batches)


def test_incremental_upsert_reads_only_new_file_without_rewriting_table(
    spark, tmp_path, output
):
    for file_index in range(9):
        rows = (
            make_response(candidate("old"), source_id=10 * file_index + n)
            for n in range(10)
        )
        write_input_file(tmp_path, "match_responses", *rows)
    current_match_upsert(spark, str(tmp_path), output.folder)
    initial_table = output.table("current_matches")
    write_input_file(
        tmp_path,
        "match_responses",
        make_response(candidate("new"), requested_at=timestamp_at(1)),
    )
    for _ in range(2):
        merged_df = current_match_upsert(spark, str(tmp_path), output.folder, batches=1)
    assert_rows(
        merged_df,
        [(n, "new" if n == 1 else "old") for n in range(90)],
        "source_id",
        "duns",
    )
    new_commits = output.table("current_matches").history(initial_table.version + 1)
    assert [(commit.kind, commit.rows) for commit in new_commits] == [
        ("change", 1),
        ("change", 0),
    ]

    with pytest.raises(ValueError, match='made with {"minimum_confidence": 5}'):
        current_match_upsert(spark, str(tmp_path), output.folder, minimum_confidence=9)


def test_staged_results_and_default_outputs_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert shared_folder in Output(spark).folder
    assert all(shared_folder in file for file in staged(numbers([(1,)])).inputFiles())


@pytest.mark.parametrize("cut", [checkpointed, staged])
def test_materialized_dataframe_survives_loss_of_shuffle_and_cached_blocks(spark, cut):
    materialized_df = cut(
        spark.range(50).repartition(4).selectExpr("id", "uuid() AS unrepeatable")
    )
    expected = values(materialized_df)
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    assert_rows(materialized_df, expected, "*")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    fake_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_temporary_settings_restores_config_on_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    with pytest.raises(Stopped), temporary_settings(spark, overrides):
        raise Stopped
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]
