"""Test the live service commands on full tables, using fake URLs, credentials and responses."""

from pyspark import cloudpickle

from firmmatch.operators.replies import with_first_candidate, parse_match_responses
from firmmatch.plans import service
from firmmatch.plans.sql import load_reference_sql
from firmmatch.service.client import ServiceConfig
from tests import offline_service
from tests.compare import assert_same_table, run_sql

cloudpickle.register_pickle_by_value(offline_service)

OFFLINE_SERVICE = ServiceConfig(
    api_url="https://service.invalid",
    token_url="https://service.invalid/token",
    key="key",
    secret="secret",
    transport=offline_service.OfflineTransport,
)

# Reference queries for the requests that each of the three commands should send.
SENT_NAMES_SQL = "SELECT DISTINCT record_id, name FROM company_records"
FETCHES_PER_COMPANY_SQL = f"""SELECT DISTINCT duns, 3::BIGINT AS count
                              FROM ({load_reference_sql('usable')})
                              WHERE confidence_code >= 5 AND duns IS NOT NULL"""
SENT_REQUESTS_SQL = (
    f"SELECT seq, is_delete FROM ({load_reference_sql('valid_requests')})"
)


def test_each_record_gets_response_matching_its_name(spark, small_tables):
    responses_df = service.service_match_calls(
        spark, small_tables, service=OFFLINE_SERVICE
    )
    matched_names_df = with_first_candidate(
        parse_match_responses(responses_df)
    ).selectExpr("record_id", "match_name AS name")
    assert_same_table(matched_names_df.toArrow(), run_sql(SENT_NAMES_SQL, small_tables))


def test_fetches_three_blocks_per_accepted_company(spark, small_tables):
    blocks_df = service.service_block_calls(
        spark, small_tables, service=OFFLINE_SERVICE
    )
    block_counts_df = (
        blocks_df.where("contains(payload, block_id)").groupBy("duns").count()
    )
    assert_same_table(
        block_counts_df.toArrow(), run_sql(FETCHES_PER_COMPANY_SQL, small_tables)
    )


def test_each_valid_request_gets_response_matching_its_operation(spark, small_tables):
    responses_df = service.service_watchlist_calls(
        spark, small_tables, service=OFFLINE_SERVICE
    ).selectExpr("call_id AS seq", "contains(reply_json, 'removed') AS is_delete")
    assert_same_table(responses_df.toArrow(), run_sql(SENT_REQUESTS_SQL, small_tables))
