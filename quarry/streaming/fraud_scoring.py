"""Score transactions as they land and append alerts, exactly once across restarts.

The stream reads landed Parquet files with a declared schema, drops a
repeated txn_id within a 72-hour event-time watermark, applies the fitted
feature expressions and the trained forest, and appends to a Parquet alerts
table. The file sink's commit log and the checkpoint make a restart resume
where it stopped without losing or repeating a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import models, sampling
from quarry.operators.features import smote
from quarry.operators.scorer import FraudScorer
from quarry.plans import fraud
from quarry.sources.tables import distinct_by

# Declared layout of a landed transaction row.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("name_orig", T.StringType()),
        T.StructField("oldbalance_org", T.DoubleType()),
        T.StructField("newbalance_orig", T.DoubleType()),
        T.StructField("name_dest", T.StringType()),
        T.StructField("oldbalance_dest", T.DoubleType()),
        T.StructField("newbalance_dest", T.DoubleType()),
        T.StructField("is_fraud", T.IntegerType()),
        T.StructField("is_flagged_fraud", T.IntegerType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LATENESS = "72 hours"


def start_scoring(
    spark: SparkSession,
    source: str,
    scorer: FraudScorer,
    alerts: str,
    checkpoint: str,
    max_files_per_trigger: int = 1,
):
    """Start the scoring stream over every file available now; returns the running query."""
    stream = (
        spark.readStream.schema(TRANSACTION_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source)
    )
    once = stream.withWatermark("event_time", LATENESS).dropDuplicatesWithinWatermark(["txn_id"])
    scored = scorer.score(once)
    return (
        scored.writeStream.format("parquet")
        .option("path", alerts)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def run_scoring(spark: SparkSession, source: str, scorer: FraudScorer, alerts: str, checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Process everything that has landed, then stop (rerunnable from the checkpoint)."""
    query = start_scoring(spark, source, scorer, alerts, checkpoint, max_files_per_trigger)
    query.awaitTermination()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """The committed alert rows (the sink's log hides files of unfinished batches)."""
    return spark.read.parquet(alerts).select("txn_id", "event_time", "score", "alert")


def train_scorer(rows: DataFrame) -> FraudScorer:
    """The fraud report's forest, ready for the stream: sampled, split, fitted and rebalanced on training rows."""
    sample = sampling.sample_exact(distinct_by(rows, fraud.KEY), fraud.KEY, fraud.SAMPLE_ROWS, fraud.SEED)
    split = sampling.stratified_split(sample, fraud.KEY, fraud.LABEL, fraud.TEST_SHARE, fraud.SEED)
    train = split.filter(F.col("part") == "train").persist()
    feats, _, scaler, encoder = fraud.build_features(train, train)
    feats = feats.persist()
    model = models.random_forest(smote(feats, fraud.KEY, "label", "features", 5, fraud.SEED), "features", "label", seed=fraud.SEED, **fraud.FOREST)
    feats.unpersist()
    train.unpersist()
    return FraudScorer(model, encoder, scaler)
