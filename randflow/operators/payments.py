"""Applying payment requests to invoices in order.

Each request sees the balance earlier requests left, so outcomes are a fold,
not a running sum: a refused request leaves the balance alone and a later,
smaller one may succeed. Per invoice, requests go in (payment_date,
payment_seq) order; outcomes, first match wins:

* NO_INVOICE   - the invoice does not exist;
* ALREADY_PAID - the invoice is PAID at that point;
* BAD_AMOUNT   - the amount (rounded half up to cents) is NULL or <= 0;
* BAD_METHOD   - the payment method is longer than 20 characters;
* OVERPAYMENT  - the amount exceeds the current balance;
* ACCEPTED     - the balance falls by the amount; PAID at 0.00, else PARTIALLY_PAID.

Two exact strategies share these rules. Invoices with at most
``FOLD_GROUP_LIMIT`` requests are folded over their sorted requests with the
SQL ``aggregate`` function, one bounded group per invoice. Larger invoices,
which could hold a third of all requests, are resolved in halving phases
whose prefix sums are computed over range partitions, so no invoice's
requests ever sit in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from randflow.session import shared_dir

ACCEPTED, NO_INVOICE, ALREADY_PAID = "ACCEPTED", "NO_INVOICE", "ALREADY_PAID"
BAD_AMOUNT, BAD_METHOD, OVERPAYMENT = "BAD_AMOUNT", "BAD_METHOD", "OVERPAYMENT"
MAX_METHOD_LENGTH = 20

# Largest number of requests of one invoice folded inside a single group.
FOLD_GROUP_LIMIT = 256
# Requests of large invoices that one range takes at least, so that few requests make few tasks.
RANGE_ROWS = 50_000
# Upper bound on halving phases: each phase at least halves a balance in cents.
MAX_PHASES = 64

MONEY = "decimal(12,2)"
RESULT_COLUMNS = ["payment_seq", "invoice_id", "payment_date", "payment_amount", "payment_method",
                  "outcome", "balance_after", "status_after", "reference_number"]


def prepare_requests(requests: DataFrame) -> DataFrame:
    """Round amounts half up to cents and flag the amount and method rules."""
    amount = F.round(F.col("payment_amount"), 2).cast(MONEY)
    return requests.select(
        "invoice_id", "payment_date", "payment_seq",
        amount.alias("payment_amount"),
        "payment_method",
        (amount.isNull() | (amount <= 0)).alias("_bad_amount"),
        F.coalesce(F.char_length("payment_method") > MAX_METHOD_LENGTH, F.lit(False)).alias("_bad_method"),
    )


def _fold_small(requests: DataFrame, invoices: DataFrame) -> DataFrame:
    """Fold each invoice's sorted requests with ``aggregate``; bounded groups only."""
    item = F.struct("payment_date", "payment_seq", "payment_amount", "payment_method",
                    "_bad_amount", "_bad_method")
    groups = requests.groupBy("invoice_id").agg(F.array_sort(F.collect_list(item)).alias("_items"))
    start = F.struct(F.col("total_amount_due").cast(MONEY).alias("bal"), F.col("status").alias("st"),
                     F.array().cast("array<struct<seq:bigint,outcome:string,bal:decimal(12,2),st:string>>").alias("outs"))

    def step(acc, x):
        def emit(outcome, bal, status):
            out = F.struct(x["payment_seq"].alias("seq"), F.lit(outcome).alias("outcome"),
                           bal.cast(MONEY).alias("bal"), status.alias("st"))
            return F.struct(bal.cast(MONEY).alias("bal"), status.alias("st"),
                            F.concat(acc["outs"], F.array(out)).alias("outs"))
        remaining = (acc["bal"] - x["payment_amount"]).cast(MONEY)
        new_status = F.when(remaining == 0, F.lit("PAID")).otherwise(F.lit("PARTIALLY_PAID"))
        return (F.when(acc["st"] == "PAID", emit(ALREADY_PAID, acc["bal"], acc["st"]))
                 .when(x["_bad_amount"], emit(BAD_AMOUNT, acc["bal"], acc["st"]))
                 .when(x["_bad_method"], emit(BAD_METHOD, acc["bal"], acc["st"]))
                 .when(x["payment_amount"] > acc["bal"], emit(OVERPAYMENT, acc["bal"], acc["st"]))
                 .otherwise(emit(ACCEPTED, remaining, new_status)))

    folded = groups.join(invoices.select("invoice_id", "total_amount_due", "status"), "invoice_id").select(
        "invoice_id", "_items", F.aggregate("_items", start, step)["outs"].alias("_outs"))
    return folded.select("invoice_id", F.explode(F.arrays_zip("_items", "_outs")).alias("_z")).select(
        "invoice_id",
        F.col("_z._items.payment_date").alias("payment_date"),
        F.col("_z._items.payment_seq").alias("payment_seq"),
        F.col("_z._items.payment_amount").alias("payment_amount"),
        F.col("_z._items.payment_method").alias("payment_method"),
        F.col("_z._outs.outcome").alias("outcome"),
        F.col("_z._outs.bal").alias("balance_after"),
        F.col("_z._outs.st").alias("status_after"),
    )


def exclusive_prefix_sum(df: DataFrame, key: str, order: list[str], value: str, out: str,
                         partitions: int) -> DataFrame:
    """Sum of ``value`` over the earlier rows of the same ``key``, skew-safe.

    Rows are range-partitioned on (key, order), so one key may span many
    partitions. Each partition sums its own rows; the partial totals of the
    earlier partitions of a key (at most ``partitions`` rows per key) are added.
    """
    ranged = df.repartitionByRange(partitions, key, *order).withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint()
    local = Window.partitionBy("_pid", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    with_local = ranged.withColumn("_local", F.coalesce(F.sum(value).over(local), F.lit(0)))
    totals = ranged.groupBy(key, "_pid").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, "_pid", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    return with_local.join(offsets, [key, "_pid"]).withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("decimal(38,2)")).drop("_pid", "_local", "_offset")


def _fold_large(requests: DataFrame, invoices: DataFrame, partitions: int) -> DataFrame:
    """Resolve large invoices in halving phases, without gathering an invoice.

    A phase starts from balance ``r`` (status not PAID). Requests of at most
    r/2 ("small") are all acceptable while the balance stays above r/2, so
    with S = sum of earlier small amounts, the phase ends at the first
    request where a small one brings the balance to r/2 or below, or a larger
    one fits the balance r - S. Before that point small requests are accepted
    and larger ones refused. The balance at least halves per phase, so a
    balance of B cents needs at most log2(B) + 1 phases. Requests refused by
    the amount or method rules do not touch the balance; they are labelled
    afterwards from the accepted amounts before them.
    """
    order = ["payment_date", "payment_seq"]
    pos = F.struct(*order)
    state = invoices.select("invoice_id", F.col("total_amount_due").cast(MONEY).alias("_r"),
                            F.col("status").alias("_st"))
    base = requests.join(state, "invoice_id")
    valid = base.where(~F.col("_bad_amount") & ~F.col("_bad_method"))
    invalid = base.where(F.col("_bad_amount") | F.col("_bad_method"))
    is_paid = F.coalesce(F.col("_st") == "PAID", F.lit(False))
    pending = valid.where(~is_paid).drop("_bad_amount", "_bad_method").checkpoint()
    resolved = []
    for _ in range(MAX_PHASES):
        if pending.isEmpty():
            break
        half = (F.col("_r") / 2)
        small = F.col("payment_amount") <= half
        staged = pending.withColumn("_small_amt", F.when(small, F.col("payment_amount")).otherwise(F.lit(0)).cast(MONEY))
        staged = exclusive_prefix_sum(staged, "invoice_id", order, "_small_amt", "_s", partitions)
        before = (F.col("_r") - F.col("_s")).cast("decimal(38,2)")
        ends = (small & (before - F.col("payment_amount") <= half)) | (~small & (F.col("payment_amount") <= before))
        stop = staged.where(ends).groupBy("invoice_id").agg(F.min(pos).alias("_stop"))
        marked = staged.join(stop, "invoice_id", "left").checkpoint()
        done = F.col("_stop").isNull() | (pos <= F.col("_stop"))
        accepted = small | (pos == F.col("_stop"))
        after = F.when(accepted, before - F.col("payment_amount")).otherwise(before).cast(MONEY)
        settled = F.when(after == 0, F.lit("PAID")).otherwise(F.lit("PARTIALLY_PAID"))
        status_after = F.when(accepted, settled).otherwise(F.when(
            before < F.col("_r"), F.lit("PARTIALLY_PAID")).otherwise(F.col("_st")))
        resolved.append(marked.where(done).select(
            "invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method",
            F.when(accepted, F.lit(ACCEPTED)).otherwise(F.lit(OVERPAYMENT)).alias("outcome"),
            after.alias("balance_after"), status_after.alias("status_after")))
        end_state = marked.where(pos == F.col("_stop")).select(
            "invoice_id", (F.col("_r") - F.col("_s") - F.col("payment_amount")).cast(MONEY).alias("_nr"))
        rest = marked.where(~done).drop("_s", "_small_amt").join(end_state, "invoice_id")
        newly_paid = rest.where(F.col("_nr") == 0)
        resolved.append(newly_paid.select(
            "invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method",
            F.lit(ALREADY_PAID).alias("outcome"), F.lit(0).cast(MONEY).alias("balance_after"),
            F.lit("PAID").alias("status_after")))
        pending = rest.where(F.col("_nr") > 0).select(
            "invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method",
            F.col("_nr").alias("_r"), F.lit("PARTIALLY_PAID").alias("_st")).checkpoint()
    else:
        raise RuntimeError("payment phases did not converge")
    # Requests of invoices already PAID before the batch.
    resolved.append(valid.where(is_paid).select(
        "invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method",
        F.lit(ALREADY_PAID).alias("outcome"), F.col("_r").alias("balance_after"),
        F.col("_st").alias("status_after")))
    valid_out = resolved[0]
    for part in resolved[1:]:
        valid_out = valid_out.unionByName(part)
    valid_out = valid_out.checkpoint()
    # Requests refused by the amount or method rules see the state left by the
    # requests before them: the stored balance less the accepted amounts so far.
    keep = ["invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method"]
    paid_so_far = valid_out.select(*keep, F.when(F.col("outcome") == ACCEPTED, F.col("payment_amount"))
                                   .otherwise(F.lit(0)).cast(MONEY).alias("_v"),
                                   F.lit(False).alias("_invalid"), F.lit(False).alias("_bad_amount"))
    refused = invalid.select(*keep, F.lit(0).cast(MONEY).alias("_v"), F.lit(True).alias("_invalid"),
                             "_bad_amount")
    sums = exclusive_prefix_sum(paid_so_far.unionByName(refused), "invoice_id", order, "_v", "_paid",
                                partitions).where(F.col("_invalid")).join(state, "invoice_id")
    balance = (F.col("_r") - F.col("_paid")).cast(MONEY)
    status = (F.when(F.col("_st") == "PAID", F.lit("PAID"))
               .when(F.col("_paid") > 0, F.when(balance == 0, F.lit("PAID")).otherwise(F.lit("PARTIALLY_PAID")))
               .otherwise(F.col("_st")))
    labelled = sums.select(
        *keep,
        F.when(status == "PAID", F.lit(ALREADY_PAID)).when(F.col("_bad_amount"), F.lit(BAD_AMOUNT))
         .otherwise(F.lit(BAD_METHOD)).alias("outcome"),
        balance.alias("balance_after"), status.alias("status_after"))
    return valid_out.unionByName(labelled)


def record_payments(requests: DataFrame, invoices: DataFrame, fold_limit: int = FOLD_GROUP_LIMIT,
                    partitions: int | None = None) -> DataFrame:
    """One outcome row per request, with the balance and status after it.

    ``requests``: invoice_id, payment_date, payment_amount, payment_method,
    payment_seq. ``invoices``: invoice_id, total_amount_due, status.
    """
    shared_dir(requests.sparkSession)
    prepared = prepare_requests(requests)
    known = invoices.select("invoice_id", "total_amount_due", "status")
    ids = known.select("invoice_id", F.lit(True).alias("_exists"))
    sized = prepared.groupBy("invoice_id").agg(F.count(F.lit(1)).alias("_requests"))
    # Unknown, small and large invoices are told apart once; all that follows reads the tagged requests.
    tagged = prepared.join(ids, "invoice_id", "left").join(sized, "invoice_id").checkpoint()
    missing = tagged.where(F.col("_exists").isNull()).select(
        "invoice_id", "payment_date", "payment_seq", "payment_amount", "payment_method",
        F.lit(NO_INVOICE).alias("outcome"), F.lit(None).cast(MONEY).alias("balance_after"),
        F.lit(None).cast("string").alias("status_after"))
    present = tagged.where(F.col("_exists")).drop("_exists")
    small = _fold_small(present.where(F.col("_requests") <= fold_limit).drop("_requests"), known)
    large_requests = present.where(F.col("_requests") > fold_limit).drop("_requests")
    in_large = large_requests.count()
    if not in_large:
        outcomes = small.unionByName(missing)
    else:
        parts = partitions or min(int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1 + in_large // RANGE_ROWS)
        large = _fold_large(large_requests, known.join(
            large_requests.select("invoice_id").distinct(), "invoice_id").checkpoint(), parts)
        outcomes = small.unionByName(large).unionByName(missing)
    return outcomes.withColumn(
        "reference_number",
        F.when(F.col("outcome") == ACCEPTED, F.concat(F.lit("REF-"), F.col("invoice_id").cast("string"))),
    ).select(*RESULT_COLUMNS)


def settle_invoices(invoices: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Each invoice after the batch: balance and status after its last accepted payment."""
    accepted = outcomes.where(F.col("outcome") == ACCEPTED)
    last = accepted.groupBy("invoice_id").agg(
        F.max(F.struct("payment_date", "payment_seq", "balance_after", "status_after")).alias("_last"),
        F.count(F.lit(1)).alias("accepted_payments"),
        F.sum("payment_amount").alias("accepted_total"),
    )
    return invoices.join(last, "invoice_id", "left").select(
        *[c for c in invoices.columns if c not in ("total_amount_due", "status")],
        F.coalesce(F.col("_last.balance_after"), F.col("total_amount_due")).cast(MONEY).alias("total_amount_due"),
        F.coalesce(F.col("_last.status_after"), F.col("status")).alias("status"),
        F.coalesce(F.col("accepted_payments"), F.lit(0)).cast("bigint").alias("accepted_payments"),
        F.coalesce(F.col("accepted_total"), F.lit(0)).cast("decimal(22,2)").alias("accepted_total"),
        F.col("total_amount_due").alias("original_balance"),
        F.col("accepted_payments").isNotNull().alias("changed"),
    )
