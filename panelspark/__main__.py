"""Command-line entry point: ``python -m panelspark JOB DATA_DIR [NAME=VALUE ...]``."""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

from panelspark.plans.catalog import Job, discover_all_jobs
from panelspark.runtime import apply_recommended_settings


def _parse_options(job: Job, pairs: Sequence[str]) -> dict:
    """Parse ``NAME=VALUE`` pairs into keyword arguments for ``job``.

    Options that default to None (paths and ids) stay strings. Other values are parsed as JSON,
    falling back to the raw string.
    """
    _, _, *option_params = inspect.signature(job).parameters.values()
    defaults = {param.name: param.default for param in option_params}
    options = {}
    for name, _, raw_value in (pair.partition("=") for pair in pairs):
        if name not in defaults:
            available = ", ".join(defaults) or "none"
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; its options are: {available}"
            )
        try:
            options[name] = (
                raw_value if defaults[name] is None else json.loads(raw_value)
            )
        except json.JSONDecodeError:
            options[name] = raw_value
    return options


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the requested job from ``jobs``, which defaults to those in :mod:`panelspark.plans`."""
    jobs = jobs or discover_all_jobs()
    summaries = [
        f"  {name}: {inspect.getdoc(job).splitlines()[0]}" for name, job in jobs.items()
    ]
    parser = argparse.ArgumentParser(
        prog="panelspark",
        epilog="\n".join(["jobs:", *sorted(summaries)]).replace("``", ""),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument(
        "data_dir", help="the folder of inputs, catalog:<database> or a JDBC URL"
    )
    parser.add_argument(
        "options", nargs="*", metavar="name=value", help="options of the job"
    )
    parser.add_argument(
        "--result", help="a new folder for the result; without it, some is shown"
    )
    args = parser.parse_args(argv)

    job = jobs[args.job]
    options = _parse_options(job, args.options)
    builder = SparkSession.builder.appName(f"panelspark {args.job}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", "true"
    ).getOrCreate()
    apply_recommended_settings(spark)
    result_df = job(spark, args.data_dir, **options)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
