"""Domain constants of the weekly team pulse survey.

Every value here is a default that the operators also accept as a parameter.
Stored status and label values are German and are kept exactly as stored so
results stay comparable with existing data.
"""

from __future__ import annotations

# The built-in demonstration team; it is excluded from most admin lists.
DEMO_TEAM = "Demo-Team"

# A team name is usually "Company · Project": space, U+00B7, space.
COMPANY_SEPARATOR = " · "
# Company shown on dashboards for a team name without a separator.
FALLBACK_COMPANY = "Andere"

# Organisation view: teams with fewer answers than this are folded into one bucket.
MIN_TEAM_ANSWERS = 3
SMALL_TEAM_BUCKET = "Sonstige"

# Answer domains. Mood and communication are integer ratings 1 to 5.
RATING_MIN = 1
RATING_MAX = 5
# Workload codes and their balance scores (too little, fine, too much).
WORKLOAD_SCORES = {"zu_wenig": -1, "passt": 0, "zu_viel": 1}

# Registration status values: pending, then approved.
STATUS_PENDING = "ausstehend"
STATUS_APPROVED = "freigegeben"
CONSENT_VERSION = "v1.0"

# Workload balance labels: under-challenged, overloaded, balanced.
LABEL_UNDER = "Unterfordert"
LABEL_OVER = "Überlastet"
LABEL_BALANCED = "Ausgewogen"
# |score| bands: the label flips at 0.3; severity is green below 0.3, amber below 0.6, else red.
WORKLOAD_LABEL_BAND = 0.3
WORKLOAD_AMBER_BAND = 0.3
WORKLOAD_RED_BAND = 0.6

# KPI trend arrows ignore changes within this dead band.
TREND_DEAD_BAND = 0.005

# Early warning: both of the last two weeks need this many answers; below the
# severe threshold the drop is severe, below zero it is mild.
WARNING_MIN_ANSWERS = 5
WARNING_SEVERE_BELOW = -0.7

# Weeks that the organisation view looks back.
DEFAULT_LOOKBACK_WEEKS = 8

# Default link target of check-in messages.
DEFAULT_APP_URL = "https://pulse.example/checkin"

# The 29 characters Python's str.strip() and the regex class \s treat as
# whitespace: U+0009..U+000D, U+001C..U+001F, U+0020, U+0085, U+00A0, U+1680,
# U+2000..U+200A, U+2028, U+2029, U+202F, U+205F, U+3000. Spark's trim()
# removes only U+0020, so names and e-mails are stripped with this set.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r"
    "\x1c\x1d\x1e\x1f"
    " "
    "\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
