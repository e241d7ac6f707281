"""Standard parameters of the store analyses.

These are the values the classic reports use: the home market, the two churn windows (bounds inclusive, midnight), the inactivity
horizon and the thresholds.
"""

HOME_COUNTRY = "USA"
EARLY_WINDOW = ("2017-01-01 00:00:00", "2017-03-31 00:00:00")
LATE_WINDOW = ("2020-11-01 00:00:00", "2020-12-31 00:00:00")
INACTIVE_MONTHS = 3
MIN_GENRES = 3
TOP_TRACKS = 10
TOP_CUSTOMERS = 5
ALBUMS_TO_PROMOTE = 3
TOP_SELLERS = 10
MIN_PAIR_COUNT = 5
PLAYLIST_ADDITIONS = 10
PIVOT_GENRES = ("Rock", "Metal", "Alternative", "Punk", "Jazz")
REACTIVATION_GAP_DAYS = 90
ATTRIBUTION_DAYS = 7
SESSION_GAP_MINUTES = 30
