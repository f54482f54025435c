"""Quantiles, the audit sample, consecutive keys, neighbour rows and the decline model."""

import math

from pyspark.sql import Window
from pyspark.sql import functions as F

from casework.operators import risk, sequence, stats
from casework.plans import jobs
from tests.conftest import rows


def _rank_ok(values, v, q):
    n = len(values)
    below = sum(1 for x in values if x <= v)
    above = sum(1 for x in values if x >= v)
    return v in values and below >= math.floor((q - 0.01) * n) and above >= math.floor((1 - q - 0.01) * n)


def test_duration_quantiles_within_rank_error(spark, odd):
    contacts = jobs.load(spark, odd, "service_contacts")
    groups = {}
    for sid, d in contacts.select("service_id", "duration_minutes").collect():
        groups.setdefault(sid, []).append(d)
    for sid, n, p50, p90 in rows(jobs.duration_quantiles(spark, odd)):
        vals = [v for v in groups[sid] if v is not None]
        assert n == len(groups[sid]) and p50 <= p90
        assert _rank_ok(vals, p50, 0.5) and _rank_ok(vals, p90, 0.9)


def test_score_quartiles_within_rank_error(spark, small):
    out = rows(jobs.outcome_score_quantiles(spark, small))
    o = jobs.load(spark, small, "outcomes").join(jobs.load(spark, small, "client_profiles"), "client_id")
    groups = {}
    for h, s in o.select("housing_status", "outcome_score").collect():
        groups.setdefault(h, []).append(s)
    for h, n, p25, p50, p75 in out:
        assert n == len(groups[h]) and p25 <= p50 <= p75
        for v, q in ((p25, 0.25), (p50, 0.5), (p75, 0.75)):
            assert _rank_ok(groups[h], v, q)


def test_sample_has_exact_counts_and_is_repeatable(spark, small):
    contacts = jobs.load(spark, small, "service_contacts")
    want = {p: math.ceil(n / 100) for p, n in contacts.groupBy("program_id").count().collect()}
    a = stats.contact_audit_sample(contacts, seed=7)
    got = {p: n for p, n in a.groupBy("program_id").count().collect()}
    assert got == want
    assert sorted(rows(a)) == sorted(rows(stats.contact_audit_sample(contacts, seed=7)))
    assert sorted(rows(a)) != sorted(rows(stats.contact_audit_sample(contacts, seed=8)))
    assert a.count() == a.select("client_service_id").distinct().count()


def test_sample_of_one_hot_group_matches_brute_force(spark):
    df = spark.range(30000).select(F.col("id").alias("k"), F.when(F.col("id") % 3 == 0, 1).otherwise(
        F.col("id") % 50).alias("g"))
    got = stats.stratified_sample(df, "g", "k", 0.01, seed=3)
    h = df.withColumn("h", F.xxhash64(F.lit(3), F.col("k")))
    # The hash read as an unsigned 64-bit number.
    unsigned = F.expr("CAST(h AS DECIMAL(20,0)) + CASE WHEN h < 0 THEN 18446744073709551616BD ELSE 0BD END")
    w = Window.partitionBy("g").orderBy(unsigned, "k")
    counts = df.groupBy("g").agg(F.ceil(F.count("*") / 100).alias("need"))
    brute = (h.withColumn("rn", F.row_number().over(w)).join(counts, "g").where("rn <= need").select("k", "g"))
    assert sorted(rows(got)) == sorted(rows(brute))


def test_sampling_leaves_the_rows_of_a_group_where_they_are(spark):
    df = spark.range(0, 80000, 1, 8).select(F.col("id").alias("k"), (F.col("id") % 1).alias("g"),
                                             F.repeat(F.lit("x"), 50).alias("t"))
    # As in a large table: the rows are too many to broadcast, and far fewer groups than shuffle partitions.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "64k", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        got = stats.stratified_sample(df, "g", "k", 0.01, seed=3)
        parts = got.groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(n for _, n in parts) == 800 and max(n for _, n in parts) < 200


def test_neighbours_match_a_window(spark):
    df = spark.range(4000).select(F.when(F.col("id") % 4 == 0, 1).otherwise(F.col("id") % 13).alias("k"),
                                  (F.col("id") * 7 % 4001).alias("t"), F.col("id").alias("v"))
    got = sequence.neighbours(df, "k", ["t"], ["v"], partitions=6).select("k", "t", "prev_v", "next_v")
    w = Window.partitionBy("k").orderBy("t")
    want = df.select("k", "t", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    assert sorted(rows(got)) == sorted(rows(want))


FEATURE_TABLES = ("outcomes", "client_profiles", "client_services", "services", "service_contacts")


def test_later_events_leave_features_unchanged(spark, small):
    outcomes, clients, assigned, sessions, contacts = [jobs.load(spark, small, n) for n in FEATURE_TABLES]
    when = outcomes.agg(F.expr("percentile(unix_date(assessment_date), 0.5)").cast("int")).first()[0]
    past = F.unix_date("assessment_date") <= when
    earlier = lambda df: df.where(F.unix_date("service_date") <= when)
    whole = risk.assessment_features(outcomes, clients, assigned, sessions, contacts)
    cut = risk.assessment_features(outcomes, clients, assigned, earlier(sessions), earlier(contacts))
    assert sorted(map(repr, rows(whole.where(past)))) == sorted(map(repr, rows(cut.where(past))))


def test_decline_model_beats_chance_on_later_assessments(spark, small):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    feats = risk.assessment_features(*[jobs.load(spark, small, n) for n in FEATURE_TABLES])
    labelled = feats.where("label IS NOT NULL")
    split = labelled.agg(F.expr("percentile(unix_date(assessment_date), 0.7)").cast("int")).first()[0]
    train = labelled.where(F.unix_date("assessment_date") <= split)
    test = labelled.where(F.unix_date("assessment_date") > split)
    model = risk.train(train)
    scored = model.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="_rawpred").evaluate(scored)
    assert auc > 0.6
    out = jobs.decline_risk_model(spark, small)
    assert out.count() == jobs.latest_outcome(spark, small).count()
