"""Approximate aggregates and sampling for very large sales and harvest tables.

Distinct counts use mergeable HyperLogLog sketches (``hll_sketch_agg``), so each task folds its rows
into a small sketch and only sketches cross the network; a dashboard can keep the sketches and merge
them later. Quantiles use ``percentile_approx``, whose rank error is bounded by 1 / accuracy and which
returns values that occur in the data. Sampling hashes the id with the seed, so a row's fate does not
depend on how the table happens to be partitioned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mateflow.functions import month_text
from mateflow.operators.common import one_per_key

# HyperLogLog size: 2^14 registers, about 0.8% relative standard error; small sets are counted exactly.
HLL_LG_K = 14
# percentile_approx accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def _estimate(col: str) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), HLL_LG_K))


def approx_distinct_buyers_by_month(sales: DataFrame) -> DataFrame:
    """Exact sale count and estimated distinct buyers per month of sale."""
    return (one_per_key(sales, "sale_id", "buyer_id", "sold_on")
            .where(F.col("sold_on").isNotNull())
            .groupBy(month_text(F.col("sold_on")).alias("month"))
            .agg(F.count(F.lit(1)).alias("exact_sales"), _estimate("buyer_id").alias("est_buyers")))


def approx_distinct_workers_by_lot(harvests: DataFrame) -> DataFrame:
    """Exact harvest count and estimated distinct harvesters per lot (unknown lots kept)."""
    return (one_per_key(harvests, "harvest_id", "lot_id", "worker_id")
            .where(F.col("lot_id").isNotNull())
            .groupBy("lot_id")
            .agg(F.count(F.lit(1)).alias("harvest_count"), _estimate("worker_id").alias("est_workers")))


def approx_kilos_quantiles_by_lot(harvests: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of harvest kilos per lot."""
    return (one_per_key(harvests, "harvest_id", "lot_id", "kilos")
            .where(F.col("lot_id").isNotNull() & F.col("kilos").isNotNull())
            .groupBy("lot_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("kilos", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"))
            .select("lot_id", "n", F.col("_q")[0].cast("int").alias("p50_kilos"),
                    F.col("_q")[1].cast("int").alias("p90_kilos")))


def approx_median_amount_by_year(sales: DataFrame) -> DataFrame:
    """Approximate median sale amount per year of sale, with the exact count of priced sales."""
    return (one_per_key(sales, "sale_id", "sold_on", "amount")
            .where(F.col("sold_on").isNotNull() & F.col("amount").isNotNull())
            .groupBy(F.year("sold_on").alias("year"))
            .agg(F.count(F.lit(1)).alias("n"),
                 F.percentile_approx("amount", 0.5, QUANTILE_ACCURACY).cast("decimal(12,2)").alias("median_amount")))


def approx_heavy_buyers(sales: DataFrame, share: float = 0.05) -> DataFrame:
    """Buyers holding more than ``share`` of all distinct sales, with estimated sale counts.

    Sale ids are counted per buyer with sketches, so repeated sale rows count once without shuffling the
    sales table by id. A buyer is reported when its estimate exceeds ``share - 0.005`` of the estimated
    total: with sketch errors of a few percent this reports every buyer above ``share`` and none below
    ``share - 0.01``.
    """
    per_buyer = (sales.where(F.col("buyer_id").isNotNull())
                 .groupBy("buyer_id")
                 .agg(F.hll_sketch_agg(F.col("sale_id"), HLL_LG_K).alias("_sketch")))
    per_buyer = per_buyer.withColumn("est_sales", F.round(F.hll_sketch_estimate("_sketch")).cast("bigint"))
    total = per_buyer.select(F.hll_sketch_estimate(F.hll_union_agg("_sketch"))).scalar()
    return (per_buyer.where(F.col("est_sales") > total * (share - 0.005))
            .select("buyer_id", "est_sales"))


def _unit_hash(id_col: str, seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) that depends only on the id and the seed."""
    bits = F.xxhash64(F.col(id_col), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / float(1 << 53)


def sample_harvests_by_lot(harvests: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """Keep each distinct harvest independently with probability ``fraction`` (the same in every lot).

    The draw is a hash of the harvest id and the seed: every copy of a repeated row gets the same draw,
    so copies are removed after sampling, on the small sample only, and the same seed always gives the
    same sample whatever the partitioning.
    """
    picked = harvests.select("harvest_id", "lot_id", "worker_id", "harvested_on", "kilos") \
        .where(_unit_hash("harvest_id", seed) < F.lit(fraction))
    return picked.dropDuplicates(["harvest_id"])
