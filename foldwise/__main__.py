"""Command line: run a job over a folder of input tables.

    python -m foldwise show nb_cross_fit_report /path/to/tables
    python -m foldwise write submissions /path/to/tables /path/to/output
"""

from __future__ import annotations

import argparse

from foldwise.plans import (corpus_jobs, log_jobs, model_jobs, pretraining_jobs, publish,
                            review_jobs, score_jobs, stacking_jobs, token_jobs)
from foldwise.session import build_session

MODULES = [corpus_jobs, token_jobs, pretraining_jobs, score_jobs, stacking_jobs, model_jobs, log_jobs, review_jobs]


def find_job(name: str):
    for m in MODULES:
        f = getattr(m, name, None)
        if callable(f) and not name.startswith("_"):
            return f
    raise SystemExit(f"unknown job {name}")


def main() -> None:
    ap = argparse.ArgumentParser(prog="foldwise")
    sub = ap.add_subparsers(dest="cmd", required=True)
    show = sub.add_parser("show", help="print a job's result")
    show.add_argument("job")
    show.add_argument("tables")
    show.add_argument("--rows", type=int, default=20)
    write = sub.add_parser("write", help="run a writing job")
    write.add_argument("job", choices=sorted(publish.JOBS))
    write.add_argument("tables")
    write.add_argument("out")
    write.add_argument("--earlier", help="output folder of an earlier run, whose encodings gpt_features reuses")
    ap.add_argument("--master", default="local[*]")
    args = ap.parse_args()
    if args.cmd == "write" and args.earlier and args.job != "gpt_features":
        ap.error("only gpt_features can reuse an earlier run")
    spark = build_session(args.master)
    if args.cmd == "show":
        find_job(args.job)(spark, args.tables).show(args.rows, truncate=80)
    else:
        reused = {"earlier": args.earlier} if args.earlier else {}
        print(publish.JOBS[args.job](spark, args.tables, args.out, **reused))


if __name__ == "__main__":
    main()
