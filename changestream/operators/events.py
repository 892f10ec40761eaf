"""Change events as typed rows, and users' working sessions over them.

Fields are read strictly: a field that is absent or of another JSON type than
its column gives null, so one odd event never changes the type of a column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions import payload
from changestream.operators import documents

SESSION_GAP_S = 3600
# The largest epoch second that a timestamp can hold.
_MAX_SECOND = (2**63 - 1) // 1_000_000

EVENT_FIELDS = {
    "event_second": (payload.whole_number_of, "timestamp"),
    "site": (payload.string_of, "server_name"),
    "type": (payload.string_of, "type"),
    "namespace": (payload.whole_number_of, "namespace"),
    "title": (payload.string_of, "title"),
    "user": (payload.string_of, "user"),
    "comment": (payload.string_of, "comment"),
    "bot": (payload.flag_of, "bot"),
    "minor": (payload.truth_of, "minor"),
    "old_length": (payload.whole_number_of, "length.old"),
    "new_length": (payload.whole_number_of, "length.new"),
    "old_revision": (payload.whole_number_of, "revision.old"),
    "new_revision": (payload.whole_number_of, "revision.new"),
}


def _event_time(second: Column) -> Column:
    return F.when(F.abs(second) <= _MAX_SECOND, F.timestamp_seconds(second))


def typed_events(records: DataFrame) -> DataFrame:
    """One typed row per event id, from the latest record of that id.

    Records without an id give no row; a time beyond what a timestamp can hold is null.
    """
    latest = documents.latest_by_id(records).select(F.col("id").alias("event_id"), "source")
    rows = payload.with_fields(latest, EVENT_FIELDS, value="source")
    return rows.select("event_id", _event_time(F.col("event_second")).alias("event_time"),
                       *[name for name in EVENT_FIELDS if name != "event_second"])


def editor_sessions(events: DataFrame) -> DataFrame:
    """``user, session_start, session_end, edits, pages, bytes_changed`` per working session.

    ``events`` are typed events; edits and new pages of a known user at a known
    time count.  A session ends when more than an hour passes before the user's
    next event.  Events of one clock hour therefore always share a session, so
    they are summed first, and only the hours of a user are put in order: a user
    with a third of all events is no larger there than the hours they worked.
    """
    edits = (events.filter(F.col("type").isin("edit", "new") & F.col("user").isNotNull()
                           & F.col("event_time").isNotNull())
             .withColumn("hour", F.floor(F.unix_seconds("event_time") / SESSION_GAP_S)))
    grown = F.when(F.col("new_length").isNotNull(), F.col("new_length") - F.coalesce("old_length", F.lit(0)))
    hours = edits.groupBy("user", "hour").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"),
        F.count(F.lit(1)).alias("edits"), F.coalesce(F.sum(grown), F.lit(0)).alias("bytes_changed"))
    by_user = Window.partitionBy("user").orderBy("hour")
    pause = F.unix_seconds("first") - F.unix_seconds(F.lag("last").over(by_user))
    starts = hours.withColumn("start", F.when(pause.isNull() | (pause > SESSION_GAP_S), F.col("first")))
    hours = starts.withColumn("session_start", F.last("start", ignorenulls=True).over(by_user))
    sessions = hours.groupBy("user", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("edits").alias("edits"),
        F.sum("bytes_changed").alias("bytes_changed"))
    pages = (edits.filter(F.col("site").isNotNull() & F.col("title").isNotNull())
             .select("user", "hour", "site", "title").distinct()
             .join(hours.select("user", "hour", "session_start"), ["user", "hour"])
             .select("user", "session_start", "site", "title").distinct()
             .groupBy("user", "session_start").agg(F.count(F.lit(1)).alias("pages")))
    return (sessions.join(pages, ["user", "session_start"], "left")
            .select("user", "session_start", "session_end", "edits",
                    F.coalesce("pages", F.lit(0)).alias("pages"), "bytes_changed"))
