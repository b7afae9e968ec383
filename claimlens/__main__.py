"""Command line: ``python -m claimlens <command> ...``.

Commands
--------
audit   Run the overpayment audit over a folder of tables and write the findings.
bundle  Load a bundle's extracts, publish the audit as a view, run it and export CSV.
query   Run one stored query by name and write its rows.
list    List the stored queries.

Examples::

    python -m claimlens audit --tables /data/claims --as-of 2026-12-31 --out /data/findings
    python -m claimlens bundle --tables /data/claims --out /data/exports
    python -m claimlens query partition_by_time --tables /data/claims --out /data/q
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

# Modules whose (spark, folder) functions are the stored queries.
QUERY_MODULES = ("audit", "analytics", "bundle", "claim_status", "deploy", "findings", "followup", "routines",
                 "sql_forms", "streams", "tables")


def stored_queries() -> dict:
    """Stored queries by function name: every public ``(spark, folder)`` function
    of the query modules."""
    found = {}
    for module_name in QUERY_MODULES:
        module = importlib.import_module(f"claimlens.plans.{module_name}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if (fn.__module__ == module.__name__ and not name.startswith("_")
                    and params == ["spark", "folder"]):
                found[name] = fn
    return found


def _session(args):
    from claimlens.session import build_session

    return build_session(args.master, shuffle_partitions=args.shuffle_partitions)


def _write(df, out: str, fmt: str) -> None:
    """Write to a new folder; an existing ``out`` is never replaced."""
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        from claimlens.sources.export import CSV_OPTIONS

        writer = writer.options(**CSV_OPTIONS)
    writer.format(fmt).save(out)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="claimlens", description=__doc__.split("\n\n")[0])
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    sub = parser.add_subparsers(dest="command", required=True)

    audit = sub.add_parser("audit", help="run the overpayment audit")
    audit.add_argument("--tables", required=True, help="folder of <table>.parquet inputs")
    audit.add_argument("--as-of", required=True, help="run date, YYYY-MM-DD")
    audit.add_argument("--out", required=True)
    audit.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    audit.add_argument("--keep-mirrors", action="store_true")

    bundle = sub.add_parser("bundle", help="load, publish, run and export a bundle")
    bundle.add_argument("--tables", required=True)
    bundle.add_argument("--out", required=True, help="folder for result_<view>")
    bundle.add_argument("--as-of", default="2026-12-31")

    query = sub.add_parser("query", help="run a stored query")
    query.add_argument("name")
    query.add_argument("--tables", required=True)
    query.add_argument("--out", required=True)
    query.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])

    sub.add_parser("list", help="list the stored queries")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(stored_queries().items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name}\t{summary[0] if summary else ''}")
        return 0

    spark = _session(args)
    if args.command == "audit":
        from claimlens.plans.audit import find_overpayments
        from claimlens.sources.tables import read_table

        found = find_overpayments(read_table(spark, args.tables, "claim_lines"),
                                  read_table(spark, args.tables, "prior_findings"),
                                  read_table(spark, args.tables, "excluded_claims"), args.as_of,
                                  mirrors="keep" if args.keep_mirrors else "greater")
        _write(found, args.out, args.format)
    elif args.command == "bundle":
        from claimlens.plans.bundle import AUDIT_INPUTS, run_bundle
        from claimlens.sources.tables import read_table, table_path

        path = run_bundle(spark, read_table(spark, args.tables, "extract_files"),
                          read_table(spark, args.tables, "table_specs"),
                          {n: table_path(args.tables, n) for n in AUDIT_INPUTS}, args.out,
                          as_of=args.as_of)
        print(path)
    else:
        queries = stored_queries()
        if args.name not in queries:
            parser.error(f"unknown query {args.name!r}; see 'list'")
        _write(queries[args.name](spark, args.tables), args.out, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
