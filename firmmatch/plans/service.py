"""Jobs that replay recorded responses by default, or call the remote service if ``live`` is set.

Unless a ``ServiceConfig`` is passed, the live service is configured from the Spark settings under
``spark.firmmatch.service.``: ``apiUrl``, ``tokenUrl``, ``accessKey`` and ``secret``, and optionally
``connections``, ``callsPerSecond`` and ``callsPerTask``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from firmmatch.operators.replies import get_usable_candidates
from firmmatch.operators.results import MINIMUM_CONFIDENCE, accept_matches
from firmmatch.plans.defaults import BLOCK_IDS, REG_ID, RUN_DATE
from firmmatch.plans.inputs import read_parsed_responses
from firmmatch.service import jobs
from firmmatch.service.client import ServiceConfig
from firmmatch.service.recorded import (
    RecordedBlocks,
    RecordedMembers,
    RecordedService,
    RecordedWatchlists,
)
from firmmatch.service.watching import watch_companies
from firmmatch.sources.output import Output
from firmmatch.sources.tables import read_table
from firmmatch.validation import require_block_ids

_CONF_PREFIX = "spark.firmmatch.service."
_REQUIRED_SETTINGS = ("apiUrl", "tokenUrl", "accessKey", "secret")


def service_match_calls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    service: ServiceConfig | None = None,
    live: bool = False,
) -> DataFrame:
    """Send every company record to the service and store each raw response; resumable.

    Responses are replayed from ``match_responses`` unless the ``live`` service is used.
    Returns one row per record, with an ``answered`` flag.
    """
    backend = service or (
        _service_from_conf(spark)
        if live
        else RecordedService(read_table(spark, input_dir, "match_responses"))
    )
    output = Output(spark, output_dir)
    records = read_table(spark, input_dir, "company_records")
    return _union_unanswered_calls(
        jobs.match_records(records, backend, output).drop("response_id"), output
    )


def service_match_and_cleanse(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    run_date: date = RUN_DATE,
    basic: bool = False,
    live: bool = False,
) -> DataFrame:
    """Match raw company rows via the service and build the standard result in one run; resumable.

    Responses are replayed from ``match_responses`` unless the ``live`` service is used.
    The result is graded unless ``basic`` is set.
    """
    if live:
        service = _service_from_conf(spark)
    else:
        service = RecordedService(read_table(spark, input_dir, "match_responses"))
    output = Output(spark, output_dir)
    companies = read_table(spark, input_dir, "company_records")
    jobs.match_and_cleanse(
        companies, service, output, minimum_confidence, run_date, not basic
    )
    return output.table("results").read()


def service_block_calls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    block_ids: Sequence[str] = BLOCK_IDS,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    service: ServiceConfig | None = None,
    live: bool = False,
) -> DataFrame:
    """Fetch the data blocks of every accepted company from the service; resumable.

    The current payloads in ``data_blocks`` are replayed unless the ``live`` service is used.
    Returns one row per requested block, with an ``answered`` flag.
    """
    require_block_ids(block_ids)
    backend = service or (
        _service_from_conf(spark)
        if live
        else RecordedBlocks(read_table(spark, input_dir, "data_blocks"))
    )
    match_decisions = accept_matches(
        get_usable_candidates(read_parsed_responses(spark, input_dir)),
        minimum_confidence,
    )
    requested_blocks = match_decisions.where("accepted").withColumn(
        "block_id", explode(lit(list(block_ids)))
    )
    output = Output(spark, output_dir)
    return _union_unanswered_calls(
        jobs.fetch_blocks(requested_blocks, backend, output).drop("fetch_id"), output
    )


def service_watchlist_calls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    service: ServiceConfig | None = None,
    live: bool = False,
) -> DataFrame:
    """Send the add and delete requests to the service and download the members; resumable.

    With the ``live`` service, returns the raw responses. Otherwise, dry-runs the requests in list
    order against ``watchlist_members`` and returns the ``outcome`` of each.
    """
    requests = read_table(spark, input_dir, "watchlist_requests")
    output = Output(spark, output_dir)
    if service or live:
        return jobs.update_watchlists(
            requests, service or _service_from_conf(spark), output
        )
    members = RecordedMembers(read_table(spark, input_dir, "watchlist_members"))
    return jobs.dry_run_watchlist_updates(requests, members, output)


def service_watch_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reg_id: str = REG_ID,
    duns: str | Sequence[str] | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    delete: bool = False,
    live: bool = False,
) -> DataFrame:
    """Add companies to a service watchlist and return the outcome for each; resumable.

    Uses the given ``duns``, defaulting to all accepted matches. Responses are replayed from
    ``watchlist_replies`` unless the ``live`` service is used.
    """
    if live:
        service = _service_from_conf(spark)
    else:
        service = RecordedWatchlists(read_table(spark, input_dir, "watchlist_replies"))
    if duns is None:
        candidates = get_usable_candidates(read_parsed_responses(spark, input_dir))
        duns = accept_matches(candidates, minimum_confidence).where("accepted")
    output = Output(spark, output_dir)
    watch_companies(duns, reg_id, service, output, delete)
    return output.table("outcomes").read()


def _union_unanswered_calls(replies: DataFrame, output: Output) -> DataFrame:
    unanswered = output.table("unanswered").read().selectExpr("*", "false AS answered")
    answered = replies.selectExpr("*", "true AS answered")
    return answered.unionByName(unanswered, allowMissingColumns=True)


def _service_from_conf(spark: SparkSession) -> ServiceConfig:
    required_settings = {
        name: spark.conf.get(_CONF_PREFIX + name, None) for name in _REQUIRED_SETTINGS
    }
    if missing_keys := [
        _CONF_PREFIX + name for name, value in required_settings.items() if not value
    ]:
        raise ValueError(f"these Spark settings are missing: {', '.join(missing_keys)}")
    rate_limit = spark.conf.get(_CONF_PREFIX + "callsPerSecond", None)
    return ServiceConfig(
        *required_settings.values(),
        connections=int(
            spark.conf.get(_CONF_PREFIX + "connections", str(ServiceConfig.connections))
        ),
        calls_per_second=float(rate_limit) if rate_limit else None,
        calls_per_task=int(
            spark.conf.get(
                _CONF_PREFIX + "callsPerTask", str(ServiceConfig.calls_per_task)
            )
        ),
    )
