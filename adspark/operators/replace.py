"""Date-range replacement of fact rows, one batch or a whole replay.

A load replaces, in the target, every row dated within the batch's date range
whose account is among the batch's accounts, then inserts the batch's rows.
Rows of other accounts, or outside the range, survive. A NULL account never
matches, so such rows are never deleted.

Replaying batches 1..N in order from an empty target has a closed form: a
row of batch ``b`` survives exactly when ``b`` is the newest batch whose scope
(its accounts, its date range) covers the row's (account, date). Its own
batch always covers it, so the rule is ``run_id == cover(account, date)``.
The cover table is small (accounts x dates) and is joined on (account, date):
an equi-join with no range condition and no per-batch loop, so the replay is
one pass over the landing rows whatever the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def account_dates(rows: DataFrame, account: str, date: str = "date", run: str = "run_id") -> DataFrame:
    """One row per batch and account, NULL included: the dates it has rows on, and the batch's first and last date.

    One aggregation gives all that a replay needs to know of the landing rows;
    the window then runs over at most one row per account of a batch.
    """
    dates = rows.groupBy(run, account).agg(F.min(date).alias("_lo"), F.max(date).alias("_hi"), F.collect_set(date).alias("dates"))
    whole_batch = Window.partitionBy(run)
    return dates.select(run, account, F.min("_lo").over(whole_batch).alias("lo"), F.max("_hi").over(whole_batch).alias("hi"), "dates")


def batch_scope(batch: DataFrame, account: str, date: str = "date", run: str | None = None) -> DataFrame:
    """Accounts and date bounds of each batch.

    Returns (run, account, lo, hi): one row per distinct non-NULL account of
    the batch, with the batch's least and greatest date over all its rows,
    whatever their account. With ``run=None`` the frame is a single batch.
    """
    if run is None:
        one = batch.withColumn("_batch", F.lit(0))
        return batch_scope(one, account, date, "_batch").drop("_batch")
    return account_dates(batch, account, date, run).drop("dates").where(F.col(account).isNotNull())


def rows_in_scope(target: DataFrame, scope: DataFrame, account: str, date: str = "date") -> DataFrame:
    """Target rows that a single batch's scope covers (a semi-join)."""
    s = scope.select(F.col(account).alias("_acct"), "lo", "hi")
    cond = (target[account] == s["_acct"]) & target[date].between(s["lo"], s["hi"])
    return target.join(s, cond, "left_semi")


def replace_range(target: DataFrame, batch: DataFrame, account: str, date: str = "date", scope: DataFrame | None = None) -> DataFrame:
    """Apply one batch: drop target rows in its scope, then add its rows.

    ``scope`` defaults to the scope of ``batch`` itself; pass the scope of the
    unexploded batch when ``batch`` holds exploded rows, so that a restated
    row with no actions still clears older action rows. The scope holds one
    row per account of one batch and is broadcast when adaptive execution
    finds it small; a large one falls back to a shuffled join.
    """
    scope = batch_scope(batch, account, date) if scope is None else scope
    s = scope.select(F.col(account).alias("_acct"), "lo", "hi")
    cond = (target[account] == s["_acct"]) & target[date].between(s["lo"], s["hi"])
    survivors = target.join(s, cond, "left_anti")
    return survivors.unionByName(batch.select(*target.columns))


def cover_of(dates: DataFrame, account: str, date: str = "date", run: str = "run_id") -> DataFrame:
    """Newest batch covering each (account, date), from :func:`account_dates`: columns account, date, _cover.

    Each batch's scope is expanded to the dates of its range on which the
    account has rows at all, then reduced by ``max``. A stray far date widens a
    range but adds no more than itself.
    """
    every = F.array_distinct(F.flatten(F.collect_set("dates").over(Window.partitionBy(account))))
    known = dates.where(F.col(account).isNotNull()).withColumn("_every", every)
    within = F.filter("_every", lambda d: d.between(F.col("lo"), F.col("hi")))
    return known.select(account, run, F.explode(within).alias(date)).groupBy(account, date).agg(F.max(run).alias("_cover"))


def replay_cover(rows: DataFrame, account: str, date: str = "date", run: str = "run_id") -> DataFrame:
    """Newest batch covering each (account, date) of the landing rows; see :func:`cover_of`."""
    return cover_of(account_dates(rows, account, date, run), account, date, run)


def replay_survivors(rows: DataFrame, account: str, date: str = "date", run: str = "run_id", cover: DataFrame | None = None) -> DataFrame:
    """Rows left after applying every batch in ``run`` order to an empty target.

    ``cover`` is needed where ``rows`` are only some dates of the batches.
    """
    cover = replay_cover(rows, account, date, run) if cover is None else cover
    joined = rows.join(cover, [account, date], "left")
    return joined.where(F.col("_cover").isNull() | (F.col(run) >= F.col("_cover"))).drop("_cover")
