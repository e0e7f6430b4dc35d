"""Streaming job: keep the per-buyer transaction rollup current.

    spark-submit --py-files cohortlens.zip cohortlens/jobs/stream_rollup.py --feed FEED --table TABLE --checkpoint CKPT [--once]

New Parquet files in FEED are folded into running totals per buyer; TABLE
gets one folder per micro-batch and CKPT records progress, so a restarted job
continues where it stopped. With ``--once`` the job processes the files
present and stops; otherwise it polls every 30 seconds.
"""

from __future__ import annotations

import argparse

from cohortlens.session import build_session
from cohortlens.streaming.listing_rollup import start_listing_rollup


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--feed", required=True, help="folder that receives transaction files")
    parser.add_argument("--table", required=True, help="folder of the rollup table")
    parser.add_argument("--checkpoint", required=True, help="shared folder for stream progress")
    parser.add_argument("--glob", default="*.parquet", help="which files of the feed to read")
    parser.add_argument("--max-files", type=int, default=None, help="files per micro-batch")
    parser.add_argument("--once", action="store_true", help="stop after the files present")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("cohortlens-stream-rollup", args.master)
    query = start_listing_rollup(
        spark, args.feed, args.table, args.checkpoint, file_glob=args.glob,
        max_files_per_trigger=args.max_files, available_now=args.once,
    )
    query.awaitTermination()
    spark.stop()


if __name__ == "__main__":
    main()
