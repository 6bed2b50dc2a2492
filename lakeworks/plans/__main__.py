"""Run one job unattended and store its result as Parquet.

    python -m lakeworks.plans retail.retail_upsert /data/lake /data/out/retail_upsert
    python -m lakeworks.plans pages.top_articles /data/lake /data/out/top --param project=de --param k=20

The output folder must not exist yet; it is never replaced."""

from __future__ import annotations

import argparse
import importlib
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

MODULES = ("orders", "pages", "people", "ratings", "recommend", "retail", "activity", "flights", "posts")


def _value(text: str):
    try:
        return json.loads(text)
    except ValueError:
        return text


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a lakeworks job and store its result as Parquet.")
    parser.add_argument("job", help="module.function, for example retail.retail_upsert")
    parser.add_argument("folder", help="folder holding the input tables as <table>.parquet")
    parser.add_argument("output", help="new Parquet folder for the result")
    parser.add_argument("--param", action="append", default=[], help="name=value (JSON values allowed)")
    args = parser.parse_args(argv)
    module_name, _, function_name = args.job.partition(".")
    if module_name not in MODULES or not function_name:
        parser.error(f"job must be one of {', '.join(m + '.<job>' for m in MODULES)}")
    job = getattr(importlib.import_module(f"lakeworks.plans.{module_name}"), function_name)
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"lakeworks {args.job}").getOrCreate()
    result = job(spark, args.folder, **{k: _value(v) for k, v in params.items()})
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
