"""Command line: bring a warehouse up to date with every pending extract file.

    python -m lakeforge star  <folder>   # ingest, apply pending load dates, publish the star schema
    python -m lakeforge mart  <folder>   # ingest, apply pending load dates, rebuild mart_sales
    python -m lakeforge ingest <folder>  # ingest only
    python -m lakeforge csv   <folder>   # load the star schema from CSV files and list the refused ones

``folder`` holds ``retail_extract.parquet``, or for ``csv`` the files themselves in
folders ``load_date=<day>``. State goes to ``spark.checkpoint.dir``
(pass ``--work`` to set it for a local run). A summary by load date is printed.
"""

from __future__ import annotations

import argparse

from lakeforge.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m lakeforge")
    parser.add_argument("job", choices=["star", "mart", "ingest", "csv"])
    parser.add_argument("folder")
    parser.add_argument("--work", help="shared work folder (spark.checkpoint.dir)")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    conf = {"spark.checkpoint.dir": args.work} if args.work else {}
    spark = build_session(args.master, "lakeforge", conf)
    if args.job == "star":
        from lakeforge.plans.star import star_warehouse_load
        summary = star_warehouse_load(spark, args.folder)
    elif args.job == "mart":
        from lakeforge.plans.mart import mart_warehouse_load
        summary = mart_warehouse_load(spark, args.folder)
    elif args.job == "csv":
        from lakeforge.plans.deliveries import csv_warehouse
        from lakeforge.sources.delivered_csv import delivered_files
        _, store = csv_warehouse(spark, delivered_files(spark, args.folder), args.folder)
        summary = store.files().where("size(faults) > 0").selectExpr("file_name", "load_date", "faults[0] AS first_fault")
    else:
        from lakeforge.sources.extract import extract_store
        summary = extract_store(spark, args.folder).file_log()
    summary.orderBy("load_date").show(1000, truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
