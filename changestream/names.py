"""Fixed names and settings of the change-event statistics, in one place.

The labels, the constant key of the global count and the window sizes appear in
every published result, so they must stay exactly as written here.  Topic and
index names are defaults only; every function that uses one takes it as an
argument.
"""

# Labels of the bot statistic: a bot edit, a human edit, and an unreadable payload.
BOT = "bot"
NON_BOT = "non-bot"
PARSE_ERROR = "parse-error"

# The single key under which the global time series is counted.
TIMESERIES_KEY = "key-to-group"

# Tumbling window sizes in milliseconds: per-website counts and the global time series.
WEBSITE_WINDOW_MS = 60_000
TIMESERIES_WINDOW_MS = 10_000

# Payload fields read by the statistics and the indexer.
BOT_FIELD = "bot"
SITE_FIELD = "server_name"
ID_PATH = "meta.id"

# The change topic, as consumer groups record it in their commits.
CHANGE_TOPIC = "change.recent"

# Default output topics of the three statistics, and the default document index.
BOT_TOPIC = "stats-bots"
WEBSITE_TOPIC = "stats-website"
TIMESERIES_TOPIC = "stats-timeseries"
DOCUMENT_INDEX = "change-documents"

# Producer settings of the feed: 20 ms linger, 32 KiB batches, Snappy compression.
FEED_LINGER_MS = 20
FEED_BATCH_BYTES = 32 * 1024
FEED_COMPRESSION = "snappy"
