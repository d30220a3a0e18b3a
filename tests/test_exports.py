"""Text exports in rank order, and samples that draw repeated rows one by one."""

from __future__ import annotations

import csv
import os

from pyspark.sql import functions as F

from paysentry.operators import analysis
from paysentry.plans import table_jobs
from paysentry.sources import tables


def _only_file(folder):
    (name,) = [n for n in os.listdir(folder) if n.startswith("part-") and n.endswith(".csv")]
    with open(f"{folder}/{name}", encoding="utf-8", newline="") as file:
        return list(csv.reader(file, escapechar="\\"))


def test_top_anomalies_file_is_in_rank_order(spark, data_root, scratch):
    d = f"{data_root}/odd"
    found = table_jobs.export_top_anomalies(spark, d, out_dir=scratch).collect()
    header, *rows = _only_file(f"{scratch}/top_anomalies_csv")
    expected = analysis.top_anomalies(tables.scored_payments(spark, d)).collect()
    assert tuple(header) == analysis.TOP_ANOMALY_COLUMNS
    assert [r[0] for r in rows] == [r["transaction_id"] for r in expected] == [r["transaction_id"] for r in found]
    scores = [float(r[6]) for r in rows]
    assert len(scores) == 25 and scores == sorted(scores, reverse=True)


def test_copies_are_drawn_one_by_one(spark, data_root):
    row = tables.scored_payments(spark, f"{data_root}/sf0.001").where("amount_eur is not null and is_model_anomaly = 0").limit(1)
    copies = row.crossJoin(spark.range(4000)).drop("id")
    sample = lambda parts: analysis.score_vs_amount_sample(copies.repartition(parts), normal_fraction=0.25)
    assert 850 < sample(3).count() < 1150
    assert sample(3).count() == sample(8).count()
    flagged = copies.withColumn("is_model_anomaly", F.lit(1))
    assert analysis.score_vs_amount_sample(flagged).count() == 4000
