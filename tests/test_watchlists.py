import pytest

from firmmatch.jobs import watchlists as jobs
from firmmatch.operators import watchlists
from tests.rows import add, assert_rows, delete, frame, members, table, values

INITIAL_MEMBERS = [("r", "a"), ("r", "b"), ("s", "a")]


def test_add_reports_each_outcome_and_is_idempotent(spark, output):
    requests_df = table(
        "watchlist_requests",
        add("r", "a"),
        add("r", "c", 9),
        add("r", "c", 1),
        add("r", "  "),
        add(None, "a"),
        add("R", "\t"),
        delete("r", "a"),
    )
    assert_rows(
        watchlists.classify_add_requests(members(*INITIAL_MEMBERS), requests_df),
        [
            (1, "already_registered", "21012"),
            (2, "added", "21113"),
            (3, "already_registered", "21012"),
            (4, "invalid", None),
            (5, "invalid", None),
            (6, "added", "21113"),
        ],
        "seq",
        "outcome",
        "code",
    )
    jobs.add_members(members(*INITIAL_MEMBERS), requests_df, output)
    assert_rows(output.table("invalid_requests").read(), [(4,), (5,)], "seq")
    assert_rows(
        output.table("add_summary").read(),
        [("r", 1, 2, 1, 3, 2, 3), (None, 0, 0, 1, 0, 0, 0), ("R", 1, 0, 0, 1, 0, 1)],
    )
    first_run_df = output.table("watchlist_members").read()
    jobs.add_members(first_run_df, requests_df, output)
    for members_df in (first_run_df, output.table("watchlist_members").read()):
        assert_rows(members_df, [*INITIAL_MEMBERS, ("r", "c"), ("R", "\t")])


def test_delete_removes_only_requested_members(spark, output):
    requests_df = table(
        "watchlist_requests",
        delete("r", "a"),
        delete("r", "z"),
        delete("r", " "),
        add("r", "b"),
    )
    jobs.delete_members(members(*INITIAL_MEMBERS, ("r", " ")), requests_df, output)
    assert_rows(
        output.table("watchlist_members").read(), [("r", "b"), ("s", "a"), ("r", " ")]
    )
    outcomes_df = output.table("delete_outcomes").read()
    assert_rows(outcomes_df, [(1, True), (2, False), (3, False)], "seq", "was_member")


def test_build_requests_accepts_single_id_or_list(spark):
    add_request_df = watchlists.build_requests(spark, "r", "007")
    assert_rows(watchlists.watchlist_add(members(), add_request_df), [("r", "007")])
    delete_requests_df = watchlists.build_requests(
        spark, "r", ["a", "b"], is_delete=True
    )
    assert_rows(
        watchlists.watchlist_delete(members(*INITIAL_MEMBERS), delete_requests_df),
        [("s", "a")],
    )
    assert watchlists.build_requests(spark, "r", []).isEmpty()


@pytest.mark.parametrize("ids", [7, ["a", 7], [None], None, {"a"}])
def test_build_requests_rejects_non_string_ids(spark, ids):
    with pytest.raises(TypeError, match="must be text"):
        watchlists.build_requests(spark, "r", ids)


def test_jobs_reject_numeric_duns_column(spark, output):
    requests_df = frame(
        "seq int, reg_id string, duns int, is_delete boolean", [(1, "r", 7, True)]
    )
    for job in (jobs.add_members, jobs.delete_members):
        with pytest.raises(TypeError, match="duns must be text"):
            job(members(), requests_df, output)


def test_responses_are_counted_by_exact_code(spark):
    added_fragment = '"information": {"code": "21113"}'
    payloads_by_reg_id = {
        "added": [
            f"{{{added_fragment}}}",
            f'{{"error": {{"errorCode": "1"}}, {added_fragment}}}',
            f'{{"error": 5, {added_fragment}}}',
        ],
        "already": [f'{{"error": {{"errorCode": "21012"}}, {added_fragment}}}'],
        None: [
            None,
            "",
            f"{{{added_fragment}",
            f"[{{{added_fragment}}}]",
            f"{{{added_fragment}}} x",
            '{"information": {"code": 21113}}',
            '{"error": {"errorMessage": "21012"}}',
        ],
    }
    responses_df = table(
        "watchlist_replies",
        *(
            {"reg_id": reg_id, "reply_json": payload}
            for reg_id, payloads in payloads_by_reg_id.items()
            for payload in payloads
        ),
    )
    assert_rows(
        watchlists.summarize_responses(responses_df.union(responses_df)),
        [("added", 3, 0, 3, 0), ("already", 0, 1, 1, 0), (None, 0, 0, 0, 7)],
    )


def test_sync_plan_is_empty_after_sync(spark):
    companies_df = frame("duns string, accounts bigint", [("b", 1), ("c", 4)])
    plan_df = watchlists.build_sync_plan(members(*INITIAL_MEMBERS), companies_df, "r")
    assert_rows(plan_df, [("r", "a", True, 0), ("r", "c", False, 4)])
    synced_df = watchlists.watchlist_delete(
        watchlists.watchlist_add(members(*INITIAL_MEMBERS), plan_df), plan_df
    )
    assert watchlists.build_sync_plan(synced_df, companies_df, "r").isEmpty()


def test_overlap_lists_each_watchlist_pair_once(spark):
    assert_rows(
        watchlists.compute_overlap(
            members(*INITIAL_MEMBERS, ("Z", "a"), ("Z", "b"), ("alone", "x"))
        ),
        [("Z", "r", 2, 2, 2, 1.0), ("Z", "s", 2, 1, 1, 0.5), ("r", "s", 2, 1, 1, 0.5)],
    )


def test_health_includes_empty_and_undeclared_watchlists(spark):
    result_df = watchlists.summarize_health(
        table("watchlists", {"reg_id": "empty"}, {"reg_id": "s"}),
        members(*INITIAL_MEMBERS, ("r", "c"), ("r", "d")),
        table(
            "company_directory",
            {"duns": "a"},
            {"duns": "b", "status": ""},
            {"duns": "c", "status": None},
        ),
        frame("duns string, accounts bigint", [("a", 2), ("d", 1)]),
    )
    assert_rows(
        result_df,
        [("empty", 0, 0, 0, 0, 0, 0), ("s", 1, 1, 0, 0, 0, 0), ("r", 4, 1, 1, 1, 1, 2)],
    )


def test_alerts_are_partitioned_by_arbitrary_watchlist_ids(spark, output):
    reg_ids = [
        "wl",
        "WL",
        " wl",
        "007",
        "a/b",
        "日本",
        "__HIVE_DEFAULT_PARTITION__",
        "x" * 300,
    ]
    jobs.write_alerts(frame("reg_id string", [(reg_id,) for reg_id in reg_ids]), output)
    alerts_df = output.table("alerts").read()
    assert sorted(values(alerts_df, "reg_id")) == sorted(
        (reg_id,) for reg_id in reg_ids
    )
    assert len({file.rpartition("/")[0] for file in alerts_df.inputFiles()}) == len(
        reg_ids
    )
