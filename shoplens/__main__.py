"""Run one job from the command line.

    python -m shoplens rfm_quantile /data/shop --show 20
    python -m shoplens city_revenue /data/shop --output /data/reports/city_revenue
    python -m shoplens daily_run /data/shop --param table_path=/data/rfm_results

The job name is any function of `shoplens.jobs`; the folder holds the shop
tables.  `--param name=value` passes a job parameter (whole numbers as integers,
anything else as text).  `--output`
writes the result as Parquet (overwriting), otherwise the first rows are
printed.
"""

from __future__ import annotations

import argparse
import inspect

from shoplens import jobs
from shoplens.session import build_session


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    )


def job_parameters(job: str, items: list[str]) -> dict[str, object]:
    """NAME=VALUE texts as the job's arguments; where it takes a list, commas separate the values."""
    accepted, params = inspect.signature(getattr(jobs, job)).parameters, {}
    for item in items:
        name, text = item.split("=", 1)
        values = [int(v) if v.lstrip("-").isdigit() else v for v in text.split(",")]
        is_list = name in accepted and "Sequence" in str(accepted[name].annotation)
        params[name] = values if is_list else int(text) if text.lstrip("-").isdigit() else text
    return params


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m shoplens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("base_dir", help="folder holding the shop tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[*]; the cluster's by default")
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a job parameter; repeat for several; commas separate a list's values")
    args = parser.parse_args(argv)
    params = job_parameters(args.job, args.param)
    spark = build_session(f"shoplens-{args.job}", master=args.master)
    result = getattr(jobs, args.job)(spark, args.base_dir, **params)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
