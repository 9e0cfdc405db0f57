"""Default parameter values for the predefined pipelines."""

from datetime import date

from firmmatch.operators.blocks import COMPANY_INFO, FINANCIALS, HIERARCHY

# A fixed default date keeps runs reproducible. The CLI passes today's date instead.
RUN_DATE = date(2024, 1, 31)

# Train/test cutoff: models are trained on reviews before this date and evaluated on the rest.
LEARN_BEFORE = date(2023, 12, 1)

# Number of days before a match or data block expires and must be refetched.
EXPIRY_DAYS = 90

REG_ID = "wl_suppliers"

BLOCK_IDS = (COMPANY_INFO, FINANCIALS, HIERARCHY)
