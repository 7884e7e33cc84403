"""Default run times and date ranges for the built-in queries, chosen to match the sample tables."""

from datetime import date, datetime

FIRST_DAY = date(2024, 1, 29)
AS_OF = datetime(2024, 3, 14, 22, 0)

SALES_MORNING_RUN = datetime(2024, 3, 7, 6, 3)
SALES_EVENING_RUN = datetime(2024, 3, 7, 20, 59)
CRM_MORNING_RUN = datetime(2024, 3, 14, 7, 30)
CRM_EVENING_RUN = datetime(2024, 3, 14, 21, 30)
FIRST_MERGE = datetime(2024, 2, 28, 21, 0)

# Train/test cutoffs: models are trained on earlier data and evaluated on the rest.
SCORING_START = datetime(2024, 3, 1)
FORECAST_CUTOFF_DATE = date(2024, 3, 6)
