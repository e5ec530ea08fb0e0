"""Run one named job over a folder of tables from the command line.

    python -m delayscope history.late_rate_by_shipping_mode /data/orders
    python -m delayscope live.monitor_stream_health /data/orders --output /data/reports/health

The job is `<module>.<function>` from delayscope.plans (history, features,
training, live, streams). Without --output the first --show rows are printed;
with it the whole result is written as Parquet to a new folder. Jobs that keep
models or stream state write them below --checkpoint-dir (or the cluster's
spark.checkpoint.dir).
"""

from __future__ import annotations

import argparse
import importlib

from delayscope.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m delayscope", description=__doc__.split("\n")[0])
    parser.add_argument("job", help="<module>.<function> in delayscope.plans, e.g. live.risk_tiers")
    parser.add_argument("tables_dir", help="folder holding the *.parquet tables")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master (default: as configured)")
    parser.add_argument("--checkpoint-dir", help="shared folder for models, stream state and checkpoints")
    args = parser.parse_args(argv)

    module_name, _, func_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"delayscope.plans.{module_name}"), func_name)
    spark = build_session(master=args.master)
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.tables_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
