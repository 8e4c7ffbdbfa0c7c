"""Account activity over a trailing day, as it was known when each transaction was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000
HOURS = 24
# About so many rows are sorted by one task, however long the ledger is.
ROWS_PER_TASK = 1_000_000


def account_activity(ledger: DataFrame, key: str = "txn_id", time: str = "event_time") -> DataFrame:
    """Number and sum of the payer's and the payee's transactions in the 24 hours before each transaction.

    Transactions at the same instant do not see each other. A null amount
    counts and adds nothing; an unknown account or time has no history.

    Each account's rows are cut into hours, so an account with very many
    transactions is spread over many tasks. The trailing day of a row is then
    the earlier rows of its own hour, 23 whole hours, and those rows of the
    hour before them that are not yet a day old. Rows are sent to the second
    hour they matter in, never joined with each other.
    """
    sides = F.array(
        F.struct(F.lit("payer").alias("side"), F.col("name_orig").alias("account")),
        F.struct(F.lit("payee").alias("side"), F.col("name_dest").alias("account")),
    )
    rows = (
        ledger.select(key, F.unix_micros(time).alias("at"), F.coalesce("amount", F.lit(0.0)).alias("amount"), F.explode(sides).alias("s"))
        .select(key, "at", "amount", "s.side", "s.account", F.floor(F.col("at") / HOUR).alias("hour"))
        .filter("account is not null and at is not null")
    )
    account = ["side", "account"]
    whole = Window.partitionBy(*account).orderBy("hour").rangeBetween(1 - HOURS, -1)
    hours = (
        rows.groupBy(*account, "hour")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("total"))
        .select(
            *account, "hour",
            F.coalesce(F.sum("n").over(whole), F.lit(0)).alias("whole_n"),
            F.coalesce(F.sum("total").over(whole), F.lit(0.0)).alias("whole_amount"),
        )
    )
    uses = F.array(
        F.struct(F.col("hour"), F.col("at"), F.lit(True).alias("own")),
        F.struct((F.col("hour") + HOURS).alias("hour"), (F.col("at") + HOURS * HOUR).alias("at"), F.lit(False).alias("own")),
    )
    placed = rows.select(key, "amount", *account, F.explode(uses).alias("u")).select(key, "amount", *account, "u.*")
    # Each transaction is placed twice for its payer and twice for its payee.
    tasks = max(int(ledger.sparkSession.conf.get("spark.sql.shuffle.partitions")), 4 * ledger.count() // ROWS_PER_TASK)
    placed = placed.repartition(tasks, *account, "hour")
    bucket = Window.partitionBy(*account, "hour")
    earlier = bucket.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    # Descending, so that the frame grows as it moves.
    recent = bucket.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)

    def part(own: bool, value, window):
        return F.coalesce(F.sum(F.when(F.col("own") == own, value)).over(window), F.lit(0))

    partial = placed.select(
        key, *account, "hour", "own",
        (part(True, F.lit(1), earlier) + part(False, F.lit(1), recent)).alias("n"),
        (part(True, F.col("amount"), earlier) + part(False, F.col("amount"), recent)).alias("amount"),
    ).filter("own")
    seen = partial.join(hours, [*account, "hour"]).select(
        key, "side", (F.col("n") + F.col("whole_n")).alias("n"), (F.col("amount") + F.col("whole_amount")).alias("amount")
    )
    blank = ledger.select(key, F.lit(None).cast("string").alias("side"), F.lit(0).cast("bigint").alias("n"), F.lit(0.0).alias("amount"))

    def of(side: str, value: str):
        return F.coalesce(F.sum(F.when(F.col("side") == side, F.col(value))), F.lit(0))

    return seen.unionByName(blank).groupBy(key).agg(
        of("payer", "n").cast("bigint").alias("payer_n"), of("payer", "amount").cast("double").alias("payer_amount"),
        of("payee", "n").cast("bigint").alias("payee_n"), of("payee", "amount").cast("double").alias("payee_amount"),
    )
