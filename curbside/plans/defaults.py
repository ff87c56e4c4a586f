"""Default settings shared across jobs."""

from datetime import datetime

from curbside.functions.fiscal import FiscalCalendar

# Jobs never read the system clock, so runs are reproducible. Schedulers pass their own run time.
RUN_TIME = datetime(2022, 8, 1)
# The chain's fiscal year ends on the Saturday nearest the end of January.
FISCAL_YEARS = FiscalCalendar(year_end_month=1, week_start_day=1, shift_year=1)
