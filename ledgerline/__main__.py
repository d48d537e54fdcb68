"""Command line for schedulers: ``spark-submit -m ledgerline <job> --proc_date D ...``.

Jobs:
  ingest    stage one landing day into ROOT/psa/proc_date=D
  curate    curate ROOT/psa/proc_date=D into gold and dead letters
  daily     ingest then curate one day (retried), the scheduled run
  backfill  the daily run for every landing day, resuming after a stop
  stream    stage landing files continuously as they arrive (quarantining broken lines)
"""

from __future__ import annotations

import argparse

from ledgerline.functions.clock import processing_date
from ledgerline.plans.curation import curate_day
from ledgerline.plans.daily import backfill_daily_loads, daily_load
from ledgerline.plans.ingest import ingest_to_staging
from ledgerline.plans.tables import FeedTables, LandingFiles
from ledgerline.session import build_session
from ledgerline.sources.rates import read_rates_csv
from ledgerline.streaming.staging import start_landing_stream


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="ledgerline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("job", choices=["ingest", "curate", "daily", "backfill", "stream"])
    p.add_argument("--root", required=True, help="data root holding psa/, gold/, errors/")
    p.add_argument("--landing", help="landing root with proc_date=D/ventas_* files")
    p.add_argument("--tables", help="folder of feed line tables, instead of --landing")
    p.add_argument("--rates", help="rate table CSV (codigo_moneda,pais,factor_usd)")
    p.add_argument("--proc_date", help="processing day YYYY-MM-DD (default: today, UTC)")
    p.add_argument("--lenient", action="store_true", help="quarantine broken lines instead of failing")
    p.add_argument("--retries", type=int, default=3)
    p.add_argument("--checkpoint", help="checkpoint folder of the stream (default ROOT/_checkpoints)")
    p.add_argument("--every", default="1 minute", help="stream trigger interval; 'once' processes what has arrived")
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(app_name=f"ledgerline-{args.job}")
    feeds = None
    if args.landing:
        feeds = LandingFiles(spark, args.landing)
    elif args.tables:
        feeds = FeedTables.from_folder(spark, args.tables)
    rates = read_rates_csv(spark, args.rates) if args.rates else None
    if args.job == "ingest":
        day = processing_date(args.proc_date)
        ingest_to_staging(feeds.for_day(day), args.root, day, lenient=args.lenient)
    elif args.job == "curate":
        curate_day(spark, args.root, processing_date(args.proc_date), rates)
    elif args.job == "daily":
        daily_load(spark, feeds, rates, args.root, processing_date(args.proc_date), lenient=args.lenient, retries=args.retries)
    elif args.job == "backfill":
        backfill_daily_loads(spark, feeds, rates, args.root, lenient=args.lenient, retries=args.retries)
    else:
        queries = start_landing_stream(
            spark,
            args.landing,
            args.root,
            args.checkpoint or f"{args.root.rstrip('/')}/_checkpoints",
            available_now=args.every == "once",
            processing_time=None if args.every == "once" else args.every,
        )
        for q in queries:
            q.awaitTermination()


if __name__ == "__main__":
    main()
