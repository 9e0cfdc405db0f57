from datetime import UTC, date, datetime
from types import SimpleNamespace

import pytest

from firmmatch import cli
from tests.rows import make_response, assert_rows, candidate, write_input_file


@pytest.fixture
def run(spark, tmp_path, output, monkeypatch):
    monkeypatch.setattr(
        cli, "session_builder", lambda _: SimpleNamespace(getOrCreate=lambda: spark)
    )
    write_input_file(tmp_path, "match_responses", make_response(candidate("a", 6)))
    return lambda command, *options: cli.main(
        [command, str(tmp_path), output.folder, *options]
    )


def test_options_are_passed_to_job(run, output):
    run("match_and_cleanse", "--minimum-confidence", "7", "--run-date", "2024-03-01")
    assert_rows(
        output.table("results").read(),
        [(date(2024, 3, 1), False)],
        "update_date",
        "accepted",
    )


def test_report_table_is_named_after_command(run, output):
    run("result_count")
    assert_rows(output.table("result_count").read(), [(1, 1)])


def test_run_date_defaults_to_today_and_ids_parse_as_strings():
    parse = cli.build_parser().parse_args
    assert (
        datetime.now(UTC).date() - parse(["append_data", "in", "out"]).run_date
    ).days <= 1
    assert parse(["watchlist_add", "in", "out", "--duns", "007", "8"]).duns == [
        "007",
        "8",
    ]


def test_every_command_has_help_text():
    help_text = cli.build_parser().format_help()
    assert all(
        name in help_text and function.__doc__
        for name, function in cli.get_commands().items()
    )


def test_output_can_be_used_as_input_to_next_run(run, tmp_path, output):
    write_input_file(tmp_path, "watchlist_members", {"reg_id": "r", "duns": "a"})
    run("watchlist_add", "--reg-id", "r", "--duns", "007", "b")
    cli.main(
        [
            "watchlist_delete",
            output.folder,
            output.folder,
            "--reg-id",
            "r",
            "--duns",
            "b",
        ]
    )
    assert_rows(output.table("watchlist_members").read(), [("r", "a"), ("r", "007")])
    with pytest.raises(FileNotFoundError, match="no table match_responses"):
        cli.main(["result_count", output.folder, output.folder])


def test_save_as_writes_job_result_to_named_table(run, tmp_path, output):
    write_input_file(tmp_path, "company_directory", {"duns": "a"}, {"duns": "b"})
    write_input_file(tmp_path, "directory_updates", {"duns": "a", "is_delete": True})
    run("directory_upsert", "--save-as", "company_directory")
    assert_rows(output.table("company_directory").read(), [("b",)], "duns")
