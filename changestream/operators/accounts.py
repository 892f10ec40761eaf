"""Accounts that look like bots, learned from those that flag their changes as a bot's."""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changestream.functions import payload

ACCOUNT_FIELDS = {
    "user": (payload.string_of, "user"),
    "bot": (payload.flag_of, "bot"),
    "website": (payload.string_of, "server_name"),
}
NAME_FEATURES = 1 << 12
FOLDS = 2


def accounts(records: DataFrame) -> DataFrame:
    """``user, events, flagged, minutes, websites`` of every account: its events, those flagged as a
    bot's, and about how many minutes and websites they fall in."""
    rows = payload.with_fields(records.select("value", "timestamp"), ACCOUNT_FIELDS)
    rows = payload.keep_where(rows.withColumn("_known", F.col("user").isNotNull()), "_known")
    return rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("events"), F.sum(F.coalesce(F.col("bot"), F.lit(False)).cast("long")).alias("flagged"),
        F.approx_count_distinct(F.date_trunc("minute", "timestamp")).alias("minutes"),
        F.approx_count_distinct("website").alias("websites"))


def bot_scores(users: DataFrame) -> DataFrame:
    """``user, events, flagged, score``: from 0 to 1, how much an account looks like those that flag
    more than half of their events.

    A logistic regression reads the name, by its runs of three characters, and the
    account's activity.  Accounts are dealt into folds, and each fold is scored by a model
    of the others, so an account's own flags never count for its score.  Where the
    others are none, the score is one half.
    """
    name = F.concat(F.lit("^"), F.lower("user"), F.lit("$"))
    places = F.sequence(F.lit(1), F.greatest(F.length(name) - 2, F.lit(1)))
    rows = users.select(
        "user", "events", "flagged", (F.col("flagged") * 2 > F.col("events")).cast("double").alias("label"),
        F.pmod(F.xxhash64("user"), F.lit(FOLDS)).alias("fold"),
        F.transform(places, lambda i: F.substring(name, i, F.lit(3))).alias("parts"),
        F.log("events").alias("activity"), (F.col("events") / F.greatest("minutes", F.lit(1))).alias("pace"),
        F.log(F.col("websites") + 1).alias("reach"))
    learner = Pipeline(stages=[
        HashingTF(numFeatures=NAME_FEATURES, binary=True, inputCol="parts", outputCol="name"),
        VectorAssembler(inputCols=["name", "activity", "pace", "reach"], outputCol="features"),
        LogisticRegression(regParam=0.01, maxIter=30),
    ])
    scored = []
    for fold in range(FOLDS):
        own, others = rows.filter(F.col("fold") == fold), rows.filter(F.col("fold") != fold)
        if others.isEmpty():
            own = own.withColumn("score", F.lit(0.5))
        else:
            own = learner.fit(others).transform(own).withColumn("score", vector_to_array("probability")[1])
        scored.append(own.select("user", "events", "flagged", "score"))
    return reduce(DataFrame.union, scored)
