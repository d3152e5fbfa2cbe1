"""Default dates for jobs that operate on an accounting period."""

from datetime import date

# Q1 accounting close. The cutoff is midnight at the start of this date.
QUARTER_CLOSE = date(2022, 4, 1)

# Last business day of the first half of the year.
LAST_DAY = date(2022, 6, 30)

# Models are trained on orders placed before this date and evaluated on the rest.
HOLDOUT_START = date(2022, 6, 1)
