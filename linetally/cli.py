"""Command-line entry point: run one job from an input landing to an output folder.

Usage::

    python -m linetally.cli JOB --input PATH --output DIR [--quarantine DIR]
                            [--strict] [--text] [--key-file FILE] [--master URL]

    python -m linetally.cli table NAME --tables DIR --output DIR [--key-file FILE]
                                  [--quarantine DIR]

    python -m linetally.cli stream JOB --landing DIR --out DIR [--once]
                            [--files-per-batch N] [--key-file FILE]

    python -m linetally.cli merge --input PATH --table DIR [--cutoff TIME]

``--input`` is a landing table (Parquet) or, with ``--text``, plain text files
read line by line. ``--output`` must not exist. Malformed lines (line_id,
line, reason) go to ``--quarantine``, a new Parquet table, by default beside the
output with ``-malformed`` added to its name; patient lines are quarantined
without their content. ``--strict`` fails the run when any line
is malformed, before anything is written. The de-identification jobs read
their AES key (16, 24 or 32 bytes) from ``--key-file`` so that it never
appears on a command line. ``table`` runs any analysis of the catalogue
over a folder of landing tables and writes its result as a Parquet table;
``patent_family_sizes`` also writes its malformed lines to ``--quarantine``.
``stream`` runs a streaming job over a folder where Parquet files land,
keeping results, side outputs and progress under ``--out``; with ``--once``
it processes what has landed and stops, otherwise it runs until stopped.
``merge`` performs one incremental merge run of newly arrived call lines into
a persistent per-caller table; run it as often as lines land.
The exit status is 0 on success and 1 on failure.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linetally.plans import calls, listening, patents, patients, salaries, temperatures
from linetally.plans import weather, words
from linetally.session import build_session
from linetally.sinks.text import write_key_value, write_records, write_table
from linetally.sources import parsers
from linetally.sources.landing import read_lines

JOBS = (
    "word_count", "word_length_histogram", "hot_cold_days", "sub_patent_count",
    "yearly_max_temperature", "average_salary", "deidentify_patients",
    "deidentify_patients_reference_layout", "listener_activity", "heavy_callers",
)


def _landing(spark: SparkSession, args) -> DataFrame:
    if not args.text:
        return spark.read.parquet(args.input)
    # Plain files carry no arrival time; the jobs here do not need one.
    return read_lines(spark, args.input).withColumn("arrived_at", F.lit(None).cast("timestamp"))


def _finish(parsed: parsers.Parsed, args, name: str) -> DataFrame:
    """The well-formed rows, once the malformed lines are set aside."""
    if args.strict:
        parsed.require_clean(name)
    write_table(parsed.rejects, args.quarantine)
    return parsed.rows


def _require_new(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        if place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place):
            raise SystemExit(f"{path} already exists")


def _read_key(args) -> bytes:
    if not args.key_file:
        raise SystemExit("a --key-file is required for de-identification")
    with open(args.key_file, "rb") as handle:
        return handle.read().rstrip(b"\r\n")


def run(spark: SparkSession, args) -> None:
    out = args.output
    args.quarantine = args.quarantine or f"{out.rstrip('/')}-malformed"
    _require_new(spark, out, args.quarantine)
    landing = _landing(spark, args)
    job = args.job
    if job == "word_count":
        write_key_value(words.word_count(landing), out, "word", ["n"])
    elif job == "word_length_histogram":
        write_key_value(words.word_length_histogram(landing), out, "n_bytes", ["n"])
    elif job == "hot_cold_days":
        parsed = parsers.station_readings(landing)
        rows = weather.hot_cold_days(_finish(parsed, args, "station lines"))
        write_key_value(rows, out, "day", ["label"])
    elif job == "sub_patent_count":
        parsed = parsers.patent_pairs(landing)
        write_key_value(patents.sub_patent_count(_finish(parsed, args, "patent lines")),
                        out, "patent", ["n"])
    elif job == "yearly_max_temperature":
        parsed = parsers.year_temperatures(landing)
        rows = temperatures.yearly_max_temperature(_finish(parsed, args, "year lines"))
        write_key_value(rows, out, "year", ["max_temp"])
    elif job == "average_salary":
        parsed = parsers.salary_pairs(landing)
        rows = salaries.average_salary(_finish(parsed, args, "salary lines"))
        write_key_value(rows, out, "name", [F.col("avg_salary").cast("float")])
    elif job == "deidentify_patients":
        key = _read_key(args)
        parsed = parsers.patient_rows(landing)
        write_records(patients.deidentify(_finish(parsed, args, "patient lines"), key), out)
    elif job == "deidentify_patients_reference_layout":
        key = _read_key(args)
        write_records(patients.deidentify_shifted_layout(landing, key), out)
    elif job == "listener_activity":
        parsed = parsers.listen_events(landing)
        rows = listening.listener_activity(_finish(parsed, args, "listening lines"))
        write_key_value(rows, out, "user_id", ["shared", "radio", "total", "skipped"])
    elif job == "heavy_callers":
        parsed = parsers.call_records(landing)
        write_key_value(calls.heavy_callers(_finish(parsed, args, "call lines")),
                        out, "caller", ["minutes"])
    else:
        raise SystemExit(f"unknown job {job!r}")


def run_table(argv: list[str]) -> int:
    """``table NAME --tables DIR --output DIR``: any analysis, written as Parquet."""
    from linetally.catalog import ANALYSES, KEYED, QUARANTINING

    parser = argparse.ArgumentParser(prog="linetally table")
    parser.add_argument("name", choices=sorted(ANALYSES))
    parser.add_argument("--tables", required=True,
                        help="folder holding the landing tables as <table>.parquet")
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine")
    parser.add_argument("--key-file")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    try:
        if args.quarantine and args.name not in QUARANTINING:
            raise SystemExit(f"{args.name} takes no --quarantine")
        more = {"key": _read_key(args)} if args.name in KEYED else {}
        spark = build_session(master=args.master, app_name=f"linetally-{args.name}")
        if args.name in QUARANTINING:
            more["quarantine"] = args.quarantine or f"{args.output.rstrip('/')}-malformed"
            _require_new(spark, args.output, more["quarantine"])
        analysis = QUARANTINING.get(args.name, ANALYSES[args.name])
        write_table(analysis(spark, args.tables, **more), args.output)
    except SystemExit as exc:
        print(f"linetally: {exc}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"linetally: {args.name} failed: {type(exc).__name__}: "
              f"{str(exc).splitlines()[0] if str(exc) else ''}", file=sys.stderr)
        return 1
    return 0


def run_stream(argv: list[str]) -> int:
    """``stream JOB --landing DIR --out DIR [--once]``: a streaming job over a landing folder."""
    from linetally.streaming import jobs

    starts = {
        "word_count": jobs.word_count_stream,
        "listener_activity": jobs.listener_activity_stream,
        "heavy_callers": jobs.heavy_callers_stream,
        "deidentify_patients": jobs.deidentify_stream,
        "hot_cold_days": jobs.hot_cold_days_stream,
        "hourly_std_minutes": jobs.hourly_std_minutes_stream,
    }
    parser = argparse.ArgumentParser(prog="linetally stream")
    parser.add_argument("job", choices=sorted(starts))
    parser.add_argument("--landing", required=True, help="folder the Parquet files land in")
    parser.add_argument("--out", required=True, help="folder for results, side outputs, progress")
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--key-file")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    try:
        key = _read_key(args) if args.job == "deidentify_patients" else None
        spark = build_session(master=args.master, app_name=f"linetally-stream-{args.job}")
        lines = jobs.landing_stream(spark, args.landing,
                                    max_files_per_trigger=args.files_per_batch)
        paths = jobs.StreamPaths(args.out)
        if key is not None:
            queries = starts[args.job](lines, paths, key, available_now=args.once)
        else:
            queries = starts[args.job](lines, paths, available_now=args.once)
        jobs.await_all(queries)
    except SystemExit as exc:
        print(f"linetally: {exc}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"linetally: stream {args.job} failed: {type(exc).__name__}: "
              f"{str(exc).splitlines()[0] if str(exc) else ''}", file=sys.stderr)
        return 1
    return 0


def run_merge(argv: list[str]) -> int:
    """``merge --input PATH --table DIR [--cutoff TIME]``: one incremental merge run."""
    import datetime as dt

    from linetally.streaming.incremental import merge_new_calls

    parser = argparse.ArgumentParser(prog="linetally merge")
    parser.add_argument("--input", required=True, help="the call landing (Parquet)")
    parser.add_argument("--table", required=True, help="folder of the per-caller table")
    parser.add_argument("--cutoff", help="latest arrival to merge, 'YYYY-MM-DD HH:MM:SS' UTC")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    try:
        cutoff = (dt.datetime.strptime(args.cutoff, "%Y-%m-%d %H:%M:%S")
                  .replace(tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)
                  if args.cutoff else None)
        spark = build_session(master=args.master, app_name="linetally-merge")
        info = merge_new_calls(spark, spark.read.parquet(args.input), args.table, cutoff)
        print(f"run {info.run}: merged {info.merged_calls} calls up to {info.cutoff}")
    except Exception as exc:
        print(f"linetally: merge failed: {type(exc).__name__}: "
              f"{str(exc).splitlines()[0] if str(exc) else ''}", file=sys.stderr)
        return 1
    return 0


def main(argv: list[str] | None = None) -> int:
    argv = sys.argv[1:] if argv is None else argv
    if argv and argv[0] == "table":
        return run_table(argv[1:])
    if argv and argv[0] == "merge":
        return run_merge(argv[1:])
    if argv and argv[0] == "stream":
        return run_stream(argv[1:])
    parser = argparse.ArgumentParser(prog="linetally", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--quarantine")
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--text", action="store_true", help="read plain text files")
    parser.add_argument("--key-file")
    parser.add_argument("--master")
    args = parser.parse_args(argv)
    try:
        spark = build_session(master=args.master, app_name=f"linetally-{args.job}")
        run(spark, args)
    except SystemExit as exc:
        print(f"linetally: {exc}", file=sys.stderr)
        return 1
    except Exception as exc:
        print(f"linetally: {args.job} failed: {type(exc).__name__}: "
              f"{str(exc).splitlines()[0] if str(exc) else ''}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
