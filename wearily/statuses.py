"""Status codes for payloads and wearers."""

# Payload validation statuses.
ACCEPTED = "accepted"
INVALID = "invalid"
MISSING_DATA = "missing_data"

# Validation statuses for a window of days.
OK = "ok"
INSUFFICIENT_DAYS = "insufficient_days"
STALE_WINDOW = "stale_window"
