"""A ranking of an accident's nearby links that is learned from labelled incidents.

Each candidate link is described by a few coarse features: its place among the links by distance and
by slowdown, and how much farther it is than the nearest. The model holds, for each value of a
feature, how much likelier it is for the answer than for another link (its weight of evidence).
All it needs are counts. The counts of all dates but one are the total less that date's own, so every
date gets a model that never saw it from a single pass, however many dates there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slowlink.params import DEFAULT, Params
from slowlink.plans.attribution import Attribution, accident_attribution
from slowlink.plans.labelled_reports import labelled_attribution
from slowlink.session import materialize, shared_dir

# number of values of each feature
FEATURES = {"by_distance": 8, "by_slowdown": 8, "farther": 8}
MODEL_SCHEMA = "feature string, value int, weight double"


def link_features(a: Attribution) -> DataFrame:
    """``event_id, link_id`` and the features of every candidate link, those without pings included."""
    of_event = Window.partitionBy("event_id")
    # both directions of a road are equally far
    distance = F.round("distance", 2)
    apart = F.col("distance") - F.min("distance").over(of_event)
    return (a.candidates.join(a.ranked.select("event_id", "link_id", "result_score", "rank"),
                              ["event_id", "link_id"], "left")
            .select("event_id", "link_id",
                    F.least(F.dense_rank().over(of_event.orderBy(distance)) - 1, F.lit(7))
                    .alias("by_distance"),
                    F.when(F.col("result_score").isNull(), 7).otherwise(
                        F.least(F.col("rank") - 1, F.lit(6))).alias("by_slowdown"),
                    F.least(F.ceil(F.log2(1 + apart / 2)), F.lit(7)).cast("int").alias("farther")))


def weights(counts: DataFrame, answers: str, others: str, all_answers: str, all_others: str) -> Column:
    """Log of how much likelier a value is for answers than for other links; 0 without answers."""
    values = F.element_at(F.create_map(*[F.lit(v) for f in FEATURES.items() for v in f]),
                          counts["feature"])
    likelier = ((F.col(answers) + 1) / (F.col(all_answers) + values)
                / ((F.col(others) + 1) / (F.col(all_others) + values)))
    return F.when(F.col(all_answers) > 0, F.log(likelier)).otherwise(0.0)


def count_values(links: DataFrame) -> DataFrame:
    """``fold, feature, value`` with how many answers and other links have the value, in the fold and
    in all folds. Events whose answer is no candidate teach nothing and are left out."""
    known = F.max("is_answer").over(Window.partitionBy("event_id"))
    values = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value"))
                                 for f in FEATURES]))
    counts = (links.withColumn("known", known).select("fold", "known", "is_answer", values.alias("v"))
              .groupBy("fold", "v.feature", "v.value")
              .agg(F.count_if(F.col("known") & F.col("is_answer")).alias("answers"),
                   F.count_if(F.col("known") & ~F.col("is_answer")).alias("others")))
    for count in ("answers", "others"):
        for name, group in (("fold", ["fold", "feature"]), ("value", ["feature", "value"]),
                            ("all", ["feature"])):
            counts = counts.withColumn(f"{name}_{count}",
                                       F.sum(count).over(Window.partitionBy(*group)))
    return counts


def weight_map(model: DataFrame, *by: str) -> DataFrame:
    """One row per model (those of ``by``, or a single one): ``weights``, by feature and value."""
    key = F.concat_ws(":", "feature", "value")
    return model.groupBy(*by).agg(
        F.map_from_entries(F.collect_list(F.struct(key, "weight"))).alias("weights"))


def with_probability(links: DataFrame) -> DataFrame:
    """Adds ``probability`` and ``rank`` to links that have their features and ``weights``. A value
    that the model has never seen counts for nothing."""
    evidence = sum((F.coalesce(F.try_element_at("weights", F.concat(F.lit(f + ":"), F.col(f))),
                               F.lit(0.0)) for f in FEATURES), F.lit(0.0))
    of_event = Window.partitionBy("event_id")
    odds = F.exp(F.col("evidence") - F.max("evidence").over(of_event))
    first = of_event.orderBy(F.col("probability").desc(), "link_id")
    return (links.withColumn("evidence", evidence).withColumn("odds", odds)
            .withColumn("probability", F.col("odds") / F.sum("odds").over(of_event))
            .withColumn("rank", F.row_number().over(first)).drop("weights", "evidence", "odds"))


def learn_link_ranking(spark: SparkSession, source_dir: str, out: str | None = None,
                       params: Params = DEFAULT) -> DataFrame:
    """Rank the candidate links of every labelled incident by a model that never saw its date, and
    save the model of all dates to ``model/`` in ``out``, for :func:`rank_accidents`.

    Returns ``event_id, link_id, is_answer, probability, rank``. Without an answer to learn from on
    other dates, all links of an event are equally probable."""
    out = out.rstrip("/") if out else shared_dir(spark, "link_ranking", fresh=True)
    events, a = labelled_attribution(spark, source_dir, params)
    answers = events.select("event_id", "answer_link",
                            F.coalesce(F.col("event_date").cast("string"), F.lit("")).alias("fold"))
    links = materialize(link_features(a).join(answers, "event_id").withColumn(
        "is_answer", F.coalesce(F.col("link_id") == F.col("answer_link"), F.lit(False))))
    counts = materialize(count_values(links))
    (counts.select("feature", "value",
                   weights(counts, "value_answers", "value_others", "all_answers", "all_others")
                   .alias("weight")).distinct()
     .write.mode("overwrite").parquet(f"{out}/model"))
    unseen = counts.select("fold", "feature", "value", *[
        (F.col(f"{of}_{count}") - F.col(own)).alias(f"{of}_{count}")
        for count in ("answers", "others") for of, own in (("value", count), ("all", f"fold_{count}"))])
    model = unseen.withColumn(
        "weight", weights(unseen, "value_answers", "value_others", "all_answers", "all_others"))
    return with_probability(links.join(weight_map(model, "fold"), "fold")).select(
        "event_id", "link_id", "is_answer", "probability", "rank")


def rank_accidents(spark: SparkSession, source_dir: str, model: str,
                   params: Params = DEFAULT) -> DataFrame:
    """The candidate links of every accident, ranked by a saved model (the ``model`` folder)."""
    links = link_features(accident_attribution(spark, source_dir, params))
    saved = weight_map(spark.read.schema(MODEL_SCHEMA).parquet(model)).first()  # 24 numbers at most
    entries = [F.lit(v) for entry in saved["weights"].items() for v in entry] if saved else []
    weights = F.create_map(*entries).cast("map<string,double>")
    return with_probability(links.withColumn("weights", weights)).select(
        "event_id", "link_id", "probability", "rank")
