"""End-to-end company onboarding pipeline."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from firmmatch.jobs.onboarding import onboard
from firmmatch.operators.blocks import COMPANY_INFO, expand_payload_columns
from firmmatch.operators.results import MINIMUM_CONFIDENCE
from firmmatch.plans.defaults import REG_ID, RUN_DATE
from firmmatch.sources.output import Output
from firmmatch.sources.tables import file_labels, read_table


def onboard_companies(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    minimum_confidence: int = MINIMUM_CONFIDENCE,
    block_ids: Sequence[str] = (COMPANY_INFO,),
    reg_id: str = REG_ID,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Match and enrich all accounts and add their companies to a watchlist. Runs are resumable."""
    accounts = onboard(
        read_table(spark, input_dir, "company_records"),
        read_table(spark, input_dir, "company_directory"),
        read_table(spark, input_dir, "data_blocks"),
        read_table(spark, input_dir, "watchlist_members"),
        Output(spark, output_dir),
        block_ids=block_ids,
        reg_id=reg_id,
        run_date=run_date,
        minimum_confidence=minimum_confidence,
        identify=file_labels,
    )
    return expand_payload_columns(accounts, block_ids).selectExpr(
        "* EXCEPT (update_date, outcome)", "outcome"
    )
