"""Funnel and spend KPIs as one pass of conditional aggregates.

Two rule sets exist and disagree on three metrics:

- ``standard``: valid requests are node >= 2, bids entered need the bid flag,
  and impressions are mode 2 only.
- ``cumulative``: valid requests are node 2 or 3, a won order also counts as a
  bid entered, and clicks (mode 3) also count as impressions.

Null flags and codes act as 0. Spend sums prices in thousandths and divides by 1000
once. The sums run in exact decimal arithmetic (six places), so that totals do not
depend on partitioning. What a price has beyond that, such as more places, a size that
no decimal holds, or an infinite value, is summed beside it as a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KPI_COUNT_COLUMNS = ["primeval_req", "valid_req", "ad_req", "in_bid", "success_bid", "shows", "clicks"]
KPI_MONEY_COLUMNS = ["dsp_consume", "dsp_cost"]
KPI_COLUMNS = KPI_COUNT_COLUMNS + KPI_MONEY_COLUMNS
RULE_SETS = ("standard", "cumulative")


def _z(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def billable_win() -> Column:
    """Effective, billed and won: the rows whose prices count as spend.

    Null for some rows with null flags, which conditions treat like false. As a filter it reaches the Parquet scan.
    """
    return (F.col("iseffective") == 1) & (F.col("isbilling") == 1) & (F.col("iswin") == 1)


def money_parts(price: str, cond: Column, name: str) -> list[Column]:
    """The sums of ``price`` over rows meeting ``cond`` that :func:`merged_money` adds up."""
    exact = F.col(price).try_cast("decimal(28,6)")
    rest = F.col(price) - F.coalesce(exact.cast("double"), F.lit(0.0))
    return [F.sum(F.when(cond, exact)).alias(f"_{name}_exact"), F.sum(F.when(cond, rest)).alias(f"_{name}_rest")]


def _money(exact: Column, rest: Column) -> Column:
    return (F.coalesce(exact, F.lit(0)).cast("double") + F.coalesce(rest, F.lit(0.0))) / F.lit(1000.0)


def money_sum(price: str, cond: Column) -> Column:
    """Sum of ``price / 1000`` over rows meeting ``cond``; 0.0 when none."""
    return _money(*money_parts(price, cond, "sum"))


def merged_money(name: str) -> Column:
    """The money that :func:`money_parts` rows of ``name`` add up to."""
    return _money(F.sum(f"_{name}_exact"), F.sum(f"_{name}_rest"))


def kpi_conditions(rules: str = "standard") -> dict[str, Column]:
    """The seven counting conditions of a rule set, by metric name."""
    if rules not in RULE_SETS:
        raise ValueError(f"unknown KPI rule set {rules!r}; expected one of {RULE_SETS}")
    mode, node = _z("requestmode"), _z("processnode")
    eff, bill = _z("iseffective") == 1, _z("isbilling") == 1
    bid, win, order = _z("isbid") == 1, _z("iswin") == 1, _z("adorderid") != 0
    won_order = eff & bill & win & order
    if rules == "standard":
        return {
            "primeval_req": (mode == 1) & (node >= 1),
            "valid_req": (mode == 1) & (node >= 2),
            "ad_req": (mode == 1) & (node == 3),
            "in_bid": eff & bill & bid,
            "success_bid": won_order,
            "shows": (mode == 2) & eff,
            "clicks": (mode == 3) & eff,
        }
    return {
        "primeval_req": (mode == 1) & (node >= 1),
        "valid_req": (mode == 1) & node.isin(2, 3),
        "ad_req": (mode == 1) & (node == 3),
        "in_bid": eff & bill & (bid | (win & order)),
        "success_bid": won_order,
        "shows": mode.isin(2, 3) & eff,
        "clicks": (mode == 3) & eff,
    }


def kpi_aggs(rules: str = "standard") -> list[Column]:
    """Nine aggregate columns: seven bigint counts, then spend and cost as doubles."""
    conds = kpi_conditions(rules)
    counts = [F.count_if(conds[name]).alias(name) for name in KPI_COUNT_COLUMNS]
    win = billable_win()
    return counts + [
        money_sum("winprice", win).alias("dsp_consume"),
        money_sum("adpayment", win).alias("dsp_cost"),
    ]


def kpi_partial_aggs(rules: str = "standard") -> list[Column]:
    """KPIs in mergeable form: the seven counts and the parts of the price sums (not yet divided).

    Aggregating by a fine key with these, joining side tables on the small
    result and finishing with :func:`kpi_merge_aggs` gives the same report as
    :func:`kpi_aggs` on the joined log, without joining the log itself.
    """
    conds = kpi_conditions(rules)
    win = billable_win()
    return [F.count_if(conds[name]).alias(name) for name in KPI_COUNT_COLUMNS] + [
        *money_parts("winprice", win, "consume"), *money_parts("adpayment", win, "cost")]


def kpi_merge_aggs() -> list[Column]:
    """Finishes :func:`kpi_partial_aggs` rows into the nine KPI columns."""
    return [F.sum(name).cast("long").alias(name) for name in KPI_COUNT_COLUMNS] + [
        merged_money("consume").alias("dsp_consume"), merged_money("cost").alias("dsp_cost")]
