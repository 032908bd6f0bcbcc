"""Command line: run a job over parquet tables or the original text files.

    python -m amity JOB --tables DIR [--out PATH] [--k N] [--needle TEXT]
    python -m amity JOB --adjacency F --members F --businesses F --reviews F --out PATH
    python -m amity co-reviewed-businesses --tables DIR --param m=3 --out PATH

Report jobs write tab-separated lines (no header) to the ``--out`` folder;
other jobs write parquet, hash-partitioned on their key when they have one.
Output folders must not exist yet: nothing is overwritten. Without ``--out``
the first rows are printed; ``--explain`` prints the physical plan instead. ``clean-reviews``, ``clean-friend-lists`` and
``clean-members`` write the clean rows and the quarantined rows to separate
folders; ``merge-latest-reviews`` merges the reviews into a keyed table
holding the current version of each review id.  ``import-text-files`` loads
text files into typed tables and sets bad lines aside:

    python -m amity import-text-files --adjacency F --members F --businesses F --reviews F --out DIR
"""

from __future__ import annotations

import argparse
import inspect
import sys

from amity import jobs
from amity.plans import graph, profiles, quality
from amity.session import build_session
from amity.sinks.reports import REPORT_LAYOUTS, write_report
from amity.sinks.tables import UpsertLog, write_keyed_table
from amity.sources import text as text_sources
from amity.sources.imports import import_text_files
from amity.sources.members import read_members

# Jobs whose output is a report: (layout, ordering of the lines).
REPORTS = {
    "mutual_friend_counts": ("mutual_friend_counts", None),
    "top_pairs_with_profiles": ("top_pairs_with_profiles", ["rank"]),
    "top_pairs_with_profiles_left": ("top_pairs_with_profiles", ["rank"]),
    "ratings_by_location": ("ratings_by_location", None),
    "ratings_by_location_full_row": ("ratings_by_location", None),
    "top_rated_businesses": ("top_rated_businesses", ["rank", "full_address", "categories"]),
    "top_rated_businesses_rounded": ("top_rated_businesses", ["rank", "full_address", "categories"]),
}

# Keys of jobs written as keyed tables.
TABLE_KEYS = {
    "mutual_friendships": ["user1", "user2"],
    "mutual_friend_counts": ["user1", "user2"],
    "merged_adjacency": ["user_id"],
    "business_directory": ["business_id"],
    "latest_reviews": ["review_id"],
    "distinct_businesses": ["business_id"],
}


def _inputs(spark, args):
    """Tables from ``--tables`` or from text files in the original layouts."""
    if args.tables:
        return args.tables
    tables = {}
    if args.adjacency:
        tables["friend_lists"] = text_sources.read_adjacency_text(spark, args.adjacency)
    if args.members:
        tables["members"] = text_sources.scan_text_lines(spark, args.members)
    if args.businesses:
        tables["businesses"] = text_sources.read_businesses_text(spark, args.businesses)
    if args.reviews:
        tables["reviews"] = text_sources.read_reviews_text(spark, args.reviews)
    return tables


def _value(text: str):
    for kind in (int, float):
        try:
            return kind(text)
        except ValueError:
            pass
    return text


def _call(name, spark, base, args):
    fn = getattr(jobs, name)
    params = inspect.signature(fn).parameters
    kwargs = {}
    for p in ("k", "needle"):
        v = getattr(args, p)
        if v is not None and p in params:
            kwargs[p] = v
    for item in args.param or []:
        key, _, text = item.partition("=")
        if key not in params:
            raise SystemExit(f"{name} takes no parameter {key!r}")
        kwargs[key] = _value(text)
    return fn(spark, base, **kwargs)


def _clean_reviews(spark, base, out):
    reviews, businesses = jobs._t(spark, base, "reviews"), jobs._t(spark, base, "businesses")
    quality.clean_reviews(reviews, businesses).write.parquet(f"{out}/clean")
    quality.review_quarantine(reviews, businesses).write.parquet(f"{out}/quarantine")


def _clean_friend_lists(spark, base, out):
    fl = jobs._t(spark, base, "friend_lists")
    write_keyed_table(graph.merged_adjacency(fl), f"{out}/clean", ["user_id"])
    graph.friend_list_quarantine(fl).write.parquet(f"{out}/quarantine")


def _clean_members(spark, base, out):
    members = jobs._t(spark, base, "members")
    write_keyed_table(read_members(members, strict=True), f"{out}/clean", ["user_id"])
    profiles.member_quarantine(members).write.parquet(f"{out}/quarantine")


def _merge_latest_reviews(spark, base, out):
    """Merge the reviews into the table at ``out``: unknown ids inserted, older versions replaced."""
    log = UpsertLog(out, ["review_id"], version=["review_time", "stars", "user_id", "business_id"])
    last = log.last_batch(spark)
    batch_id = 0 if last is None else last + 1
    log.write_batch(quality.latest_reviews(jobs._t(spark, base, "reviews")), batch_id)


COMMANDS = {
    "clean-reviews": _clean_reviews,
    "clean-friend-lists": _clean_friend_lists,
    "clean-members": _clean_members,
    "merge-latest-reviews": _merge_latest_reviews,
}


def job_names() -> list[str]:
    """Command-line names of every job (``mutual-friend-counts`` for ``jobs.mutual_friend_counts``)."""
    names = [n for n, fn in inspect.getmembers(jobs, inspect.isfunction)
             if not n.startswith("_") and fn.__module__ == jobs.__name__
             and list(inspect.signature(fn).parameters)[:2] == ["spark", "base"]]
    return sorted(n.replace("_", "-") for n in names)


def main(argv=None) -> int:
    epilog = ("jobs: " + ", ".join(job_names()) + "\ncommands: " + ", ".join(sorted([*COMMANDS, "import-text-files"])))
    ap = argparse.ArgumentParser(prog="amity", description=__doc__, epilog=epilog,
                                 formatter_class=argparse.RawDescriptionHelpFormatter)
    ap.add_argument("job")
    ap.add_argument("--tables", help="folder with <table>.parquet files")
    ap.add_argument("--adjacency", help="adjacency text: user<TAB>f1,f2,...")
    ap.add_argument("--members", help="profile text: ten comma-separated fields")
    ap.add_argument("--businesses", help="business text: id::address::categories")
    ap.add_argument("--reviews", help="review text: review_id::user_id::business_id::stars")
    ap.add_argument("--out", help="output folder")
    ap.add_argument("--format", choices=["report", "parquet"], help="output format (default by job)")
    ap.add_argument("--k", type=int)
    ap.add_argument("--needle")
    ap.add_argument("--param", action="append", metavar="NAME=VALUE",
                    help="any other job parameter, e.g. --param heavy_degree=500 (repeatable)")
    ap.add_argument("--master", help="Spark master URL (default: from the environment)")
    ap.add_argument("--explain", action="store_true",
                    help="print the formatted physical plan instead of running the job")
    args = ap.parse_args(argv)

    spark = build_session(args.master, f"amity-{args.job}")
    if args.job == "import-text-files":
        files = {"friend_lists": args.adjacency, "members": args.members, "businesses": args.businesses, "reviews": args.reviews}
        if not args.out or not any(files.values()):
            ap.error(f"{args.job} needs --out and at least one text file")
        import_text_files(spark, {name: path for name, path in files.items() if path}, args.out).orderBy("file", "outcome").show(truncate=False)
        return 0
    base = _inputs(spark, args)
    job = args.job.replace("-", "_")
    if args.job in COMMANDS:
        if not args.out:
            ap.error(f"{args.job} needs --out")
        COMMANDS[args.job](spark, base, args.out)
        return 0
    if not hasattr(jobs, job) or job.startswith("_"):
        ap.error(f"unknown job {args.job}")
    df = _call(job, spark, base, args)
    if args.explain:
        df.explain("formatted")
        return 0
    if not args.out:
        df.show(20, truncate=False)
        return 0
    fmt = args.format or ("report" if job in REPORTS else "parquet")
    if fmt == "report":
        layout, order = REPORTS.get(job, (None, None))
        columns = REPORT_LAYOUTS[layout] if layout else df.columns
        write_report(df, columns, args.out, order=order)
    elif job in TABLE_KEYS:
        write_keyed_table(df, args.out, TABLE_KEYS[job])
    else:
        df.write.parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
