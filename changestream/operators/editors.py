"""Who edits which websites, and who comes back: editor overlap and retention.

An edit is a change event of type ``edit`` or ``new`` with a user and a website,
each a JSON string.  Users and websites compare exactly.  Both reports first reduce
edits to distinct combinations, so re-sent records change nothing and a user with
a third of all edits is no larger than the websites or periods they edited in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changestream.functions import payload, timewin

EDIT_FIELDS = {
    "type": (payload.string_of, "type"),
    "user": (payload.string_of, "user"),
    "website": (payload.string_of, "server_name"),
    "second": (payload.whole_number_of, "timestamp"),
}


def edits(records: DataFrame) -> DataFrame:
    """``user, website, second`` (null without a whole number) of every edit."""
    rows = payload.with_fields(records.select("value"), EDIT_FIELDS)
    known = F.col("type").isin("edit", "new") & F.col("user").isNotNull() & F.col("website").isNotNull()
    return payload.keep_where(rows.withColumn("_edit", known), "_edit").select("user", "website", "second")


def shared_editors(edited: DataFrame) -> DataFrame:
    """For every two websites with a common editor: ``website_a, website_b, editors_a, editors_b,
    shared, similarity``, the last being the shared part of all their editors.

    Users are first grouped by the set of websites they edit, and pairs are listed once
    for each such set.  A set never has more members than there are websites.
    """
    users = edited.groupBy("user").agg(F.array_sort(F.collect_set("website")).alias("websites"))
    sets = users.groupBy("websites").agg(F.count(F.lit(1)).alias("users"))
    sizes = sets.select(F.explode("websites").alias("website"), "users").groupBy("website").agg(F.sum("users").alias("editors"))
    pairs = (sets.select("websites", "users", F.posexplode("websites").alias("place", "website_a"))
             .select("website_a", "users", F.explode(F.slice("websites", F.col("place") + 2, F.size("websites"))).alias("website_b"))
             .groupBy("website_a", "website_b").agg(F.sum("users").alias("shared")))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.toDF(f"website_{side}", f"editors_{side}"), f"website_{side}")
    either = F.col("editors_a") + F.col("editors_b") - F.col("shared")
    return pairs.select("website_a", "website_b", "editors_a", "editors_b", "shared", (F.col("shared") / either).alias("similarity"))


def editor_retention(edited: DataFrame, period="1 hour") -> DataFrame:
    """How many of a website's new editors come back in later periods.

    ``website, cohort_start, periods_later, editors, share``: a user's cohort on a
    website is the period of their first edit there; ``share`` is relative to the whole
    cohort.  Edits without a whole-number time are left out.
    """
    width = timewin.size_ms(period) // 1000
    active = (edited.filter(F.col("second").isNotNull())
              .select("website", "user", F.floor(F.col("second") / width).alias("period")).distinct())
    joined = active.withColumn("cohort", F.min("period").over(Window.partitionBy("website", "user")))
    later = (F.col("period") - F.col("cohort")).cast("int")
    counts = joined.groupBy("website", "cohort", later.alias("periods_later")).agg(F.count(F.lit(1)).alias("editors"))
    # Nobody of a cohort is missing from its own period, where they are most.
    whole = F.max("editors").over(Window.partitionBy("website", "cohort"))
    return counts.select("website", F.timestamp_seconds(F.col("cohort") * width).alias("cohort_start"), "periods_later",
                         "editors", (F.col("editors") / whole).alias("share"))
