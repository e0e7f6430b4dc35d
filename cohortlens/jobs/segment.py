"""Batch job: segment the buyers of one input folder and write the results.

    spark-submit --py-files cohortlens.zip cohortlens/jobs/segment.py --input IN --output OUT [--no-sweep]

IN holds ``buyers.parquet`` and ``listings.parquet``. Each run adds a version to OUT;
``sources.versions.version_path`` finds the newest complete one. It holds
``cluster_summary`` (one CSV file, cluster first), ``clients_with_clusters``
(every scored buyer, CSV part files), ``k_sweep``, ``merge_tree`` (Ward tree over weighted micro-clusters) and
``merge_tree_groups`` (each buyer's group after cutting that tree).
``spark.checkpoint.dir`` must name a folder every executor can reach.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import functions as F

from cohortlens.config import DEFAULT_CONFIG
from cohortlens.operators.ward import cut_tree, ward_tree
from cohortlens.plans.model_queries import micro_clusters
from cohortlens.plans.stages import BuyerStages
from cohortlens.plans.workflow import run_segmentation
from cohortlens.session import build_session
from cohortlens.sources.versions import publish


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--input", required=True, help="folder with the input Parquet tables")
    parser.add_argument("--output", required=True, help="folder of published results")
    parser.add_argument("--no-sweep", action="store_true", help="skip the k = 2..8 sweep")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    spark = build_session("cohortlens-segment", args.master)
    stages = BuyerStages(spark, args.input)
    result = run_segmentation(stages, sweep=not args.no_sweep)

    def write(path: str) -> None:
        result.write(path)
        leaves, membership = micro_clusters(stages)
        tree = ward_tree(leaves)
        tree.write.parquet(f"{path}/merge_tree")
        groups = cut_tree(tree, leaves.count(), DEFAULT_CONFIG.cut_fraction)
        membership.join(F.broadcast(groups), "leaf").write.parquet(f"{path}/merge_tree_groups")

    logging.info("published version %d", publish(spark, args.output, write))
    for row in result.summary.orderBy("cluster").collect():
        logging.info("segment %d %s: %d buyers", row["cluster"], row["label"], row["count"])
    spark.stop()


if __name__ == "__main__":
    main()
