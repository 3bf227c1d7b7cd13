"""The loan book over time: every state of every loan, exposure per month, and features as of past days.

A loan's events (deliveries and changes) are read in order once.  Each state
gets the time from which and until which it held, so any past loan table is a
filter, not a new computation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanbook.functions import finite, large_money, money, month_label, total_money
from loanbook.operators.batches import utc_date
from loanbook.operators.quality import VALUE_COLUMNS
from loanbook.operators.scoring import band_rank_expr
from loanbook.operators.versions import EVENT_ORDER, change_events, record_events
from loanbook.rules import DEFAULT_BANDS, BandSet
from loanbook.workspace import checkpoint_base

#: Spans of days are cut into aligned blocks of 1, 2, 4, ... up to 2**BLOCK_LEVELS of them.
BLOCK_LEVELS = 10


def loan_version_history(loan_rows: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per state of a loan: its values, ``valid_from`` and ``valid_to`` (NULL while it holds).

    Of events at the same time the winner of the change-feed merge counts; an
    event that changes no value starts no new state; a deletion ends a state.
    One shuffle by loan serves all steps."""
    loan = Window.partitionBy("loan_id")
    events = record_events(loan_rows).unionByName(change_events(changes))
    following = F.lead("event_at").over(loan.orderBy(*(F.col(c).asc_nulls_first() for c in EVENT_ORDER)))
    winners = events.withColumn("_next", following).where(F.col("_next").isNull() | (F.col("_next") > F.col("event_at")))
    in_time = loan.orderBy("event_at")
    state = winners.withColumn("_state", F.struct("deleted", *VALUE_COLUMNS)).withColumn("_before", F.lag("_state").over(in_time))
    changed = F.when(F.col("_before").isNull(), ~F.col("deleted")).otherwise(~F.col("_state").eqNullSafe(F.col("_before")))
    spans = state.where(changed).withColumn("valid_to", F.lead("event_at").over(in_time))
    return spans.where(~F.col("deleted")).select("loan_id", *VALUE_COLUMNS, F.col("event_at").alias("valid_from"), "valid_to")


def loans_as_of(history: DataFrame, time: datetime | Column) -> DataFrame:
    """The loan table as it was at ``time``, from :func:`loan_version_history`."""
    at = F.lit(time)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def aligned_blocks(first: Column, until: Column) -> Column:
    """The span ``[first, until)`` as few aligned blocks: structs of ``level`` and ``block``.

    Block ``b`` of level ``k`` holds the numbers (of days) from ``b * 2**k`` on, ``2**k``
    of them.  There are at most two blocks a level, and as many of the last level as it takes."""
    blocks = []
    for k in range(BLOCK_LEVELS):
        low, high = F.shiftright(first + ((1 << k) - 1), k), F.shiftright(until, k)
        for odd, block in ((low, low), (high, high - 1)):
            blocks.append(F.when((low < high) & (odd % 2 == 1), F.struct(F.lit(k).alias("level"), block.alias("block"))))
    k = BLOCK_LEVELS
    low, high = F.shiftright(first + ((1 << k) - 1), k), F.shiftright(until, k)
    longest = F.when(low < high, F.transform(F.sequence(low, high - 1), lambda b: F.struct(F.lit(k).alias("level"), b.alias("block"))))
    return F.concat(F.array_compact(F.array(*blocks)), F.coalesce(longest, F.array()))


def customer_exposure_history(scored_rows: DataFrame, bands: BandSet = DEFAULT_BANDS) -> DataFrame:
    """Exposure per month with deliveries and non-NULL borrower, as it was at the month's end.

    ``scored_rows`` are all delivered loan rows with score and band.  A version of a loan counts from
    its month until the month of the next one.  Versions of one borrower with the same span are first added
    up, so a borrower with a large part of all loans has at most one row for every two months.  These
    spans are cut where any span of the borrower begins or ends, and added up between the cuts, where the
    exposure stays the same.  It is repeated for each month last, on its way to the output, so what is
    shuffled grows with the number of loans, not with the months for which they count."""
    day = utc_date(F.col("received_at"))
    number = (F.year(day) * 12 + F.month(day)).cast("int")
    months = scored_rows.select(number.alias("_m"), month_label(day).alias("month")).distinct()
    end = months.agg(F.max("_m") + 1).scalar()
    versions = scored_rows.select("loan_id", "received_at", "customer_id", "loan_amount", "risk_score", "risk_category", number.alias("_m"))
    next_month = F.lead("_m").over(Window.partitionBy("loan_id").orderBy("received_at"))
    versions = versions.withColumn("_until", F.coalesce(next_month, end)).where("_until > _m AND customer_id IS NOT NULL")
    score = finite("risk_score")
    spans = versions.groupBy("customer_id", "_m", "_until").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(money("loan_amount")).alias("exact"),
        F.sum(large_money("loan_amount")).alias("large"),
        F.max(finite("loan_amount")).alias("most"),
        F.sum(score).alias("scores"),
        F.count(score).alias("n_scores"),
        F.max(band_rank_expr(F.col("risk_category"), bands)).alias("band"),
    )
    borrower = Window.partitionBy("customer_id")
    cuts = F.array_sort(F.array_union(F.collect_set("_m").over(borrower), F.collect_set("_until").over(borrower)))
    inside = F.filter("_cuts", lambda cut: (cut >= F.col("_m")) & (cut <= F.col("_until")))
    pieces = spans.withColumn("_cuts", cuts).withColumn("_cuts", inside)
    pieces = pieces.withColumn("_piece", F.explode(F.transform(F.sequence(F.lit(1), F.size("_cuts") - 1), lambda i: F.struct(F.get("_cuts", i - 1).alias("first"), F.get("_cuts", i).alias("until")))))
    steady = pieces.groupBy("customer_id", "_piece").agg(
        F.sum("n").alias("n_loans"),
        total_money(F.sum("exact"), F.sum("large")).alias("total_amount"),
        F.max("most").alias("max_amount"),
        F.try_divide(F.sum("scores"), F.sum("n_scores")).alias("mean_risk_score"),
        F.element_at(F.array(*map(F.lit, bands.labels)), F.max("band")).alias("worst_band"),
    )
    monthly = steady.withColumn("_m", F.explode(F.sequence(F.col("_piece.first"), F.col("_piece.until") - 1)))
    # One row per calendar month, however many loans there are.
    return monthly.join(F.broadcast(months), "_m").select("month", "customer_id", "n_loans", "total_amount", "max_amount", "mean_risk_score", "worst_band")


#: Values of a loan's state that a default model may use.
FEATURES = ("customer_id", "loan_amount", "interest_rate", "credit_score", "debt_to_income_ratio", "payment_history_score")
DAY_MICROS = 86_400_000_000


def first_midnight(time: str) -> Column:
    """Number of the first day (since 1970) whose 00:00 UTC isn't before ``time``."""
    micros = F.unix_micros(time)
    return ((micros + F.pmod(-micros, F.lit(DAY_MICROS))) / DAY_MICROS).cast("int")


def point_in_time_features(history: DataFrame, snapshots: DataFrame) -> DataFrame:
    """What was known of a loan and its borrower at 00:00 UTC of each repayment snapshot, and what came next.

    One row per snapshot without a default that has a later one and a state of its loan in force;
    ``label`` is ``defaulted`` at the next snapshot.  ``borrower_loans`` and ``borrower_amount`` cover all loans
    of the borrower in force on that day (NULL without a borrower).  ``history`` comes from
    :func:`loan_version_history`, best from a saved table, as it is read twice.

    The time for which a state holds is cut into a few blocks of days, which are added up per borrower before
    they are shuffled.  A snapshot finds its borrower's totals in the blocks that hold its day.  So
    no task ever gets all loans of a borrower."""
    in_time = Window.partitionBy("loan_id").orderBy("observed_on")
    seen = snapshots.select("loan_id", "observed_on", "days_past_due", "defaulted", F.unix_date("observed_on").alias("_day"))
    seen = seen.withColumn("_next", F.lead("observed_on").over(in_time)).where("_next IS NULL OR _next > observed_on")
    seen = seen.withColumn("label", F.lead("defaulted").over(in_time)).where("defaulted = 0 AND _next IS NOT NULL")
    states = history.select("loan_id", *FEATURES, first_midnight("valid_from").alias("_first"), first_midnight("valid_to").alias("_until"))
    known = seen.join(states, "loan_id").where("_first <= _day AND (_until IS NULL OR _until > _day)")
    checkpoint_base(history.sparkSession)
    known = known.select("loan_id", "observed_on", "days_past_due", *FEATURES, "label", "_day").checkpoint(eager=True)

    end = known.agg(F.max("_day") + 1).scalar()
    held = states.withColumn("_until", F.least("_until", end)).where("_first < _until AND customer_id IS NOT NULL")
    totals = (
        held.withColumn("_b", F.explode(aligned_blocks(F.col("_first"), F.col("_until"))))
        .groupBy("customer_id", "_b")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(money("loan_amount")).alias("exact"), F.sum(large_money("loan_amount")).alias("large"))
    )
    blocks = [F.struct(F.lit(k).alias("level"), F.shiftright("_day", k).alias("block")) for k in range(BLOCK_LEVELS + 1)]
    days = known.where("customer_id IS NOT NULL").select("customer_id", "_day").distinct()
    borrowers = (
        days.withColumn("_b", F.explode(F.array(*blocks)))
        .join(totals, ["customer_id", "_b"])
        .groupBy("customer_id", "_day")
        .agg(F.sum("n").alias("borrower_loans"), total_money(F.sum("exact"), F.sum("large")).alias("borrower_amount"))
    )
    return known.join(borrowers, ["customer_id", "_day"], "left").select(
        "loan_id", "observed_on", "days_past_due", *FEATURES, "borrower_loans", "borrower_amount", "label"
    )
