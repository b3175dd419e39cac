"""Default job options.

To keep runs reproducible, jobs never use the system clock to filter rows. The timestamps below
apply when the caller passes none; the CLI passes the current time as ``now``.
"""

DASHBOARD_NOW = "2025-03-07T12:00:00Z"
DASHBOARD_CHANNEL = "CHzorvaluneStudio0000001"
FEED_NOW = "2025-03-15T00:00:00Z"
REWIND_TO = "2025-03-10T00:00:00Z"

STORE_CUTOFFS = ("2025-03-11T12:00:00Z",)
VIDEO_RESPONSES_CUTOFF = "2025-03-11T12:00:00Z"
CHANNEL_RESPONSES_CUTOFF = "2025-03-11T06:00:00Z"
WINDOW_CUTOFFS = ("2025-03-10T12:30:00Z", "2025-03-12T12:30:00Z")

FORECAST_TRAIN_BEFORE = "2025-03-12T00:00:00Z"
CATEGORY_TRAIN_BEFORE = "2025-03-07T00:00:00Z"

ALLOWED_LATENESS = "1 hour"
