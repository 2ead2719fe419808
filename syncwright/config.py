"""Run parameters of the nightly jobs.

The operational database's nightly run happens at ``RUN_AS_OF``. Change-based sync looks back
``LOOKBACK_HOURS`` clock hours from a table's copy watermark (twice the six-hour rebuild age) and
inspects at most ``AUDIT_CAP`` of the newest audit rows. The case extracts cover case years
2018-2021, selected by case-number prefix. Every job takes these as keyword arguments, so a caller
can run any other window.
"""

from datetime import datetime

# Clock of the nightly run.
RUN_AS_OF = datetime(2022, 1, 1, 0, 0, 0)
# Copy watermark used for the audit feed and for the certificate change feed.
AUDIT_WATERMARK = datetime(2021, 12, 31, 12, 30, 0)
PARENT_WATERMARK = datetime(2021, 12, 1, 12, 30, 0)
# Lookback in clock hours: twice the configured rebuild age of six hours.
REBUILD_AGE_HOURS = 6
LOOKBACK_HOURS = 2 * REBUILD_AGE_HOURS
# Any table older than this many days is rebuilt.
REBUILD_AGE_DAYS = 30
# Cap on the newest audit rows a change-based sync inspects.
AUDIT_CAP = 50_000
# At most this many sync rounds; from round three on only keyed sync runs.
MAX_SYNC_ROUNDS = 6
KEYED_ONLY_FROM_ROUND = 3
# Case-number prefixes of the extracted case years 2018-2021.
CASE_YEAR_PREFIXES = ("18", "19", "20", "21")
# Surveillance keywords searched in the certificate hold note.
SURVEILLANCE_TERMS = ("cov", "vac")
# Terms searched in the detailed narrative.
NARRATIVE_TERMS = ("vaccine", "fever")
# Date of the daily surveillance run.
SURVEILLANCE_AS_OF = datetime(2022, 1, 1).date()
