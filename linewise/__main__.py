"""Command line: ``python -m linewise JOB INPUT OUTPUT [options]``.

Examples::

    python -m linewise word_count /data/corpus /out/word_count
    python -m linewise unique_listeners /data/plays /out/listeners
    python -m linewise deidentify_patients /data/clinic /out/export --key-file /secure/key.bin
    python -m linewise parse:call_records /data/cdr /out/calls --quarantine /out/calls_bad
    python -m linewise connected_components /data/edges.parquet /out/labels
    python -m linewise table music.track_play_summary /data/tables /out/summary

``table FAMILY.JOB`` runs any job of ``linewise.plans`` over a folder of
Parquet line tables (``play_lines.parquet``, ``call_lines.parquet``, ...) and
writes its result as a Parquet table.

The key for de-identification is read from a file, never from the command
line, so it does not show in process listings or shell history.
"""

from __future__ import annotations

import argparse
import importlib
import json
import sys

from linewise import jobs
from linewise.session import build_session
from linewise.sources.sinks import write_table

SIMPLE_JOBS = {
    "word_count": jobs.run_word_count,
    "word_length_histogram": jobs.run_word_length_histogram,
    "inverted_index": jobs.run_inverted_index,
    "hot_cold_days": jobs.run_hot_cold_days,
    "max_temp_by_year": jobs.run_max_temp_by_year,
    "average_salary": jobs.run_average_salary,
    "sub_patent_count": jobs.run_sub_patent_count,
    "patent_pairs": jobs.run_patent_pairs,
    "long_distance_callers": jobs.run_long_distance_callers,
}
MUSIC_JOBS = ("unique_listeners", "track_shares", "radio_listens", "total_listens",
              "total_listens_radio_only", "radio_skips")
QUARANTINE_JOBS = {"patent_catalog": jobs.run_patent_catalog, "patient_master_index": jobs.run_patient_master_index}
PARSE_JOBS = ("play_records", "call_records", "weather_readings", "temperature_readings", "salary_entries")


def run_table_job(spark, name: str, tables_dir: str, output: str, key_file: str | None) -> dict:
    """Runs ``plans.<family>.<job>_from_tables`` and writes the result as Parquet."""
    family, _, job = name.partition(".")
    module = importlib.import_module(f"linewise.plans.{family}")
    run = getattr(module, f"{job}_from_tables", None)
    if run is None:
        raise SystemExit(f"no job {job!r} in linewise.plans.{family}")
    args = [spark, tables_dir]
    if family == "patients" and job != "repeated_patient_records":
        if not key_file:
            raise SystemExit(f"{name} needs --key-file")
        args.append(_read_key(key_file))
    result = run(*args)
    write_table(result, output)
    return {"n_rows": spark.read.parquet(output).count()}


def _read_key(path: str) -> bytes:
    with open(path, "rb") as handle:
        return handle.read().rstrip(b"\r\n")


def main(argv: list[str] | None = None) -> int:
    if argv is None:
        argv = sys.argv[1:]
    if argv[:1] == ["table"]:
        table_parser = argparse.ArgumentParser(prog="linewise table",
                                               description="Run a job over a folder of line tables.")
        table_parser.add_argument("job", help="FAMILY.JOB, e.g. music.track_play_summary")
        table_parser.add_argument("tables", help="folder holding the Parquet line tables")
        table_parser.add_argument("output", help="output folder (Parquet); must not exist yet")
        table_parser.add_argument("--key-file", help="file holding the 16-byte key (patients jobs)")
        table_parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
        targs = table_parser.parse_args(argv[1:])
        spark = build_session(f"linewise {targs.job}", master=targs.master)
        counters = run_table_job(spark, targs.job, targs.tables, targs.output, targs.key_file)
        print(json.dumps({"job": targs.job, **counters}))
        return 0

    names = sorted([*SIMPLE_JOBS, *MUSIC_JOBS, "deidentify_patients", "connected_components", *QUARANTINE_JOBS,
                    *[f"parse:{p}" for p in PARSE_JOBS]])
    parser = argparse.ArgumentParser(prog="linewise", description="Run one job over delivered files.")
    parser.add_argument("job", choices=names)
    parser.add_argument("input", help="input file, folder or glob")
    parser.add_argument("output", help="output folder")
    parser.add_argument("--format", default=None, choices=("text", "parquet"),
                        help="input format: raw text files (default) or a Parquet line table")
    parser.add_argument("--key-file", help="file holding the 16-byte key (deidentify_patients)")
    parser.add_argument("--columns", help="comma-separated names or positions of the fields to encrypt "
                                          "(deidentify_patients); default: all personal ones")
    parser.add_argument("--vertices", help="list of vertices, so that those without edges count too "
                                           "(connected_components)")
    parser.add_argument("--quarantine", help="folder for invalid lines (parse:* jobs, patent_catalog, patient_master_index)")
    parser.add_argument("--floor", type=int, default=None, help="lowest reported maximum (max_temp_by_year)")
    parser.add_argument("--on-invalid", default="drop", choices=("drop", "fail"),
                        help="count and drop invalid lines (default) or fail at the first one")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    spark = build_session(f"linewise {args.job}", master=args.master)
    fmt = args.format or ("parquet" if args.job == "connected_components" else "text")
    if args.job in SIMPLE_JOBS:
        extra = {"floor": args.floor} if args.job == "max_temp_by_year" else {}
        if args.job not in ("word_count", "word_length_histogram", "inverted_index"):
            extra["on_invalid"] = args.on_invalid
        counters = SIMPLE_JOBS[args.job](spark, args.input, args.output, fmt=fmt, **extra)
    elif args.job in MUSIC_JOBS:
        counters = jobs.run_music_job(spark, args.job, args.input, args.output, fmt=fmt,
                                      on_invalid=args.on_invalid)
    elif args.job == "deidentify_patients":
        if not args.key_file:
            parser.error("deidentify_patients needs --key-file")
        key = _read_key(args.key_file)
        extra = {}
        if args.columns:
            extra["columns"] = [int(c) if c.isdigit() else c for c in args.columns.split(",")]
        counters = jobs.run_deidentify_patients(spark, args.input, args.output, key, fmt=fmt, **extra)
    elif args.job == "connected_components":
        counters = jobs.run_connected_components(spark, args.input, args.output, fmt=fmt,
                                                 vertices_path=args.vertices)
    else:
        if not args.quarantine:
            parser.error(f"{args.job} needs --quarantine")
        if args.job in QUARANTINE_JOBS:
            counters = QUARANTINE_JOBS[args.job](spark, args.input, args.output, args.quarantine, fmt=fmt,
                                                 on_invalid=args.on_invalid)
        else:
            counters = jobs.run_parse(spark, args.job.split(":", 1)[1], args.input, args.output,
                                      args.quarantine, fmt=fmt, on_invalid=args.on_invalid)
    print(json.dumps({"job": args.job, **{k: int(v) for k, v in counters.items()}}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
