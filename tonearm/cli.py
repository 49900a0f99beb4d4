"""Command line for running catalogue jobs with ``spark-submit``.

    spark-submit -m tonearm.cli report --tables hdfs:///catalogue --out hdfs:///results
    spark-submit tonearm/cli.py query hottest_genres --tables /data/catalogue --out /data/hg

``report`` runs the whole batch (thirteen result folders and the summary
table). ``query NAME`` runs one job from ``tonearm.plans.jobs`` and writes
its result as Parquet to ``--out``. ``list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tonearm.plans import jobs
from tonearm.session import build_session


def job_names() -> list[str]:
    skip = {"songs_of", "terms_of", "report_deliveries"}
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_")
                  and name not in skip)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tonearm")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="write all thirteen results and the summary")
    rep.add_argument("--tables", required=True, help="folder with song_info/artist_terms")
    rep.add_argument("--out", required=True, help="folder for the result folders")
    rep.add_argument("--overwrite", action="store_true")
    text = sub.add_parser("deliveries", help="the same from folders of delivered text files")
    text.add_argument("--songs", required=True, help="folder of song files")
    text.add_argument("--terms", required=True, help="folder of artist tag files")
    text.add_argument("--out", required=True, help="folder for the result folders")
    text.add_argument("--overwrite", action="store_true")
    one = sub.add_parser("query", help="run one job and write its result as Parquet")
    one.add_argument("name", choices=job_names())
    one.add_argument("--tables", required=True)
    one.add_argument("--out", required=True)
    one.add_argument("--files", help="folder for the files that the job itself writes")
    one.add_argument("--overwrite", action="store_true")
    sub.add_parser("list", help="print the job names")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    mode = "overwrite" if args.overwrite else "errorifexists"
    if args.command == "report":
        jobs.catalog_report_run(spark, args.tables, out_dir=args.out, mode=mode).show(100, False)
    elif args.command == "deliveries":
        jobs.report_deliveries(spark, args.songs, args.terms, args.out, mode).show(100, False)
    else:
        job = getattr(jobs, args.name)
        if args.files and "out_dir" not in inspect.signature(job).parameters:
            parser.error(f"{args.name} writes no files of its own")
        own = {"out_dir": args.files, "mode": mode} if args.files else {}
        job(spark, args.tables, **own).write.mode(mode).parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
