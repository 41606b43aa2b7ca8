"""Command-line entry for scheduled runs (``spark-submit -m tessera.jobs``
or ``python -m tessera.jobs``).

    python -m tessera.jobs clean-publish --source /data/shop --namespace retail
    python -m tessera.jobs reports --namespace retail --out /reports/2024-06-01
    python -m tessera.jobs similarity --source /data/movies --item 1 --out /sim/run1
    python -m tessera.jobs events --source /data/inbox --out /events

``clean-publish`` cleans the raw exports once and publishes the tables;
``reports`` then reads the published, typed tables, so each report scans
only the columns it needs instead of re-cleaning the raw text.  Run in
separate processes, the two steps need a persistent catalog (for example a
Hive metastore) so that the second finds the tables.  Output folders must be
new; nothing existing is deleted.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import publish, reports, similarity
from tessera.session import build_session, run_folder
from tessera.streaming import events


def published_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """The customers, products and orders tables of a namespace."""
    return {t: spark.table(f"{namespace}.{t}") for t in publish.TABLES}


def all_reports(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every retail report over cleaned customers, products and orders."""
    c, p, o = tables["customers"], tables["products"], tables["orders"]
    return {
        "revenue_by_category": reports.revenue_by_category(o, p),
        "top_customers": reports.top_customers(c, o),
        "monthly_revenue": reports.monthly_revenue(o),
        "status_breakdown": reports.status_breakdown(o),
        "inventory_health": reports.inventory_health(p),
        "revenue_by_country": reports.revenue_by_country(c, o),
        "buyer_segments": reports.buyer_segments(o),
        "discount_impact": reports.discount_impact(o),
        "reorder_candidates": reports.reorder_candidates(p, o),
        "order_cohorts": reports.order_cohorts(o),
    }


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera.jobs")
    sub = parser.add_subparsers(dest="command", required=True)
    cp = sub.add_parser("clean-publish", help="clean the raw exports and publish tables")
    cp.add_argument("--source", required=True, help="folder with the raw_* exports")
    cp.add_argument("--format", choices=["parquet", "csv", "csv-lines"], default="parquet",
                    help="csv-lines: no field holds a line break, so large files are split")
    cp.add_argument("--namespace", default="retail")
    rp = sub.add_parser("reports", help="write every report from published tables")
    rp.add_argument("--namespace", default="retail")
    rp.add_argument("--out", required=True)
    sp = sub.add_parser("similarity", help="score item pairs and list one item's neighbours")
    sp.add_argument("--source", required=True, help="folder with ratings and titles")
    sp.add_argument("--format", choices=["parquet", "text"], default="parquet",
                    help="text: ratings.txt (tabs) and titles.txt (pipes, ISO-8859-1)")
    sp.add_argument("--item", type=int, default=similarity.CHOSEN_ITEM)
    sp.add_argument("--out", required=True)
    ep = sub.add_parser("events", help="consume new event posts into the event table")
    ep.add_argument("--source", required=True, help="folder that receives event_posts files")
    ep.add_argument("--out", required=True, help="event table folder; its checkpoint sits beside")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "clean-publish":
        raw = (publish.read_raw_exports(spark, args.source) if args.format == "parquet" else
               publish.read_csv_exports(spark, args.source, line_breaks=args.format == "csv"))
        result = publish.retail_pipeline(raw, args.namespace,
                                         run_folder(spark, "retail"))
        for name, rows in result.previews.items():
            print(name, *rows, sep="\n")
        result.counts.show(truncate=False)
    elif args.command == "reports":
        for name, df in all_reports(published_tables(spark, args.namespace)).items():
            df.write.mode("errorifexists").parquet(f"{args.out}/{name}")
    elif args.command == "similarity":
        if args.format == "text":
            ratings = similarity.ratings_from_text(spark, f"{args.source}/ratings.txt")
            titles = similarity.titles_from_text(spark, f"{args.source}/titles.txt")
        else:
            ratings = similarity.ratings(spark, args.source)
            titles = similarity.titles(spark, args.source)
        similarity.similarity_run(ratings, titles, args.item, args.out).show(truncate=False)
    elif args.command == "events":
        events.ingest_to_table(events.read_posts_stream(spark, args.source), args.out,
                               f"{args.out}_checkpoint")


if __name__ == "__main__":
    main()
