"""Global numbering and exact medians: independent of partitioning, equal to a direct computation."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from mateflow.operators.ranks import (assign_ids, exact_median_by_group, ordered_positions, ranked_within,
                                      with_group_median)


def _rows(spark, n=5000, seed=3):
    rng = np.random.default_rng(seed)
    # A skewed group column: group 0 holds about a third of the rows; values repeat often.
    group = np.where(rng.random(n) < 0.34, 0, rng.integers(1, 40, n))
    value = rng.integers(0, 50, n).astype(float)
    pdf = pd.DataFrame({"id": np.arange(n), "g": group, "v": value})
    return spark.createDataFrame(pdf), pdf


def test_ids_do_not_depend_on_partitioning(spark):
    df, pdf = _rows(spark)
    order = [F.col("v").asc(), F.col("id").asc()]
    ids = []
    for parts in (1, 3, 17):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        got = assign_ids(df.repartition(parts), order, "new_id", after=100).toPandas()
        ids.append(dict(zip(got.id, got.new_id)))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert ids[0] == ids[1] == ids[2]
    expected = pdf.sort_values(["v", "id"]).id.tolist()
    assert [ids[0][i] for i in expected] == list(range(101, 101 + len(pdf)))


def test_positions_start_where_asked(spark):
    df, _ = _rows(spark, n=10)
    got = sorted(r.position for r in ordered_positions(df, ["id"], start=5).collect())
    assert got == list(range(5, 15))


def test_exact_median_matches_numpy(spark):
    df, pdf = _rows(spark, n=3001)
    extra = spark.createDataFrame([(99999, 77, 1.0), (99998, 77, 4.0), (99997, 78, None)], "id long, g long, v double")
    got = {r.g: r.median for r in exact_median_by_group(df.unionByName(extra), "g", "v", "id").collect()}
    untied = {r.g: r.median for r in exact_median_by_group(df.unionByName(extra), "g", "v").collect()}
    assert untied == got
    expected = pdf.groupby("g").v.median().to_dict()
    expected[77] = 2.5
    assert set(got) == set(expected)
    for g, m in expected.items():
        assert got[g] == m


def test_every_row_gets_the_median_of_its_group(spark):
    df, pdf = _rows(spark, n=2000)
    df = df.unionByName(spark.createDataFrame([(9001, None, 1.0), (9002, None, 2.0), (9003, 5, None)], df.schema))
    got = with_group_median(df, "g", "v", "id").toPandas().set_index("id")
    assert len(got) == 2002 and got.loc[9001, "median"] == got.loc[9002, "median"] == 1.5
    assert (got.loc[pdf.id, "median"].to_numpy() == pdf.groupby("g").v.transform("median").to_numpy()).all()


def test_ranks_within_groups_equal_a_window(spark):
    df, _ = _rows(spark, n=2000)
    df = df.unionByName(spark.createDataFrame([(9001, 5, None), (9002, 5, None), (9003, None, 1.0), (9004, 5, -3.0)], df.schema))
    expected = df.selectExpr("*", "rank() OVER (PARTITION BY g ORDER BY v DESC NULLS LAST) AS rank")
    assert sorted(map(str, ranked_within(df, "g", "v", width=7).collect())) == sorted(map(str, expected.collect()))
