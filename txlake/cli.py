"""Command-line interface: end-to-end project runs, file conversions, and one subcommand per job."""

import argparse
import inspect
import logging
import os.path
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from txlake.catalog import Job, all_jobs
from txlake.operators.projects import setup_status
from txlake.plans.count_files import write_fpkm
from txlake.plans.importing import IMPORTED_TABLES, SPECIES_READERS, import_files
from txlake.plans.projects import prime_projects
from txlake.plans.runs import run_from_fastq, run_projects
from txlake.plans.sheets import read_validated_sheets
from txlake.plans.stages import Run
from txlake.plans.verification import verify_folder
from txlake.session import build_session
from txlake.sources.filesystem import qualify_path
from txlake.sources.folders import read_count_files
from txlake.sources.scratch import materialize, scratch_scope


def _print_status_counts(title: str, df: DataFrame) -> None:
    counts = df.groupBy("status").count().orderBy("status").collect()
    print(f"{title}: {', '.join(f'{n} {status}' for status, n in counts) or 'none'}")


def _run_projects(spark: SparkSession, options: argparse.Namespace) -> None:
    sheets = read_validated_sheets(spark, options.data_dir, options.sheets)
    primed = prime_projects(
        sheets, options.out_dir, options.fastq_dir, only_new=not options.resume
    )
    _print_status_counts("Sheets", setup_status(sheets, primed))
    if options.prime_only:
        return
    run = Run(
        spark, options.data_dir, options.out_dir, options.fastq_dir, options.full_qc
    )
    if options.from_fastq:
        _print_status_counts(
            "Samples",
            run_from_fastq(run, primed, options.report_date, options.fragment_model),
        )
        return
    for kind, samples_df in run_projects(run, primed, options.report_date).items():
        _print_status_counts(f"{kind.capitalize()} samples", samples_df)


def _convert_to_fpkm(spark: SparkSession, options: argparse.Namespace) -> None:
    files = [qualify_path(spark, file) for file in options.files]
    common_dir = os.path.commonprefix(files).rpartition("/")[0]
    lines_df = read_count_files(
        spark, common_dir, *(file[len(common_dir) + 1 :] for file in files)
    )
    write_fpkm(lines_df, options.out_dir or common_dir)


def _import_files(spark: SparkSession, options: argparse.Namespace) -> None:
    import_files(spark, options.table, options.path, options.data_dir, options.species)


def _verify(spark: SparkSession, options: argparse.Namespace) -> None:
    status_df = materialize(verify_folder(spark, options.folder, options.digests))
    _print_status_counts("Files", status_df)
    status_df.filter("status != 'ok'").select(
        "status", "path", "first_bad_block"
    ).orderBy("status").show(truncate=False)
    if (
        status_df.filter("status = 'ok'").isEmpty()
        or not status_df.filter("status IN ('changed', 'missing')").isEmpty()
    ):
        raise SystemExit("The copy could not be verified.")


def _run_job(function: Job, spark: SparkSession, options: argparse.Namespace) -> None:
    param_names = list(inspect.signature(function).parameters)[1:]
    result_df = function(
        spark, **{name: getattr(options, name) for name in param_names}
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _add_job_command(subparsers, name: str, function: Job) -> None:
    """Add a subcommand whose options are derived from the job's signature."""
    description = inspect.getdoc(function)
    job_parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0].replace("%", "%%"),
        description=description,
    )
    job_parser.add_argument(
        "--data-dir", required=True, help="folder of the lab's tables"
    )
    job_parser.add_argument(
        "--save",
        help="new Parquet folder for the result; without it the first rows are shown",
    )
    for parameter in list(inspect.signature(function).parameters.values())[2:]:
        flag = f"--{parameter.name.replace('_', '-')}"
        if parameter.annotation is bool:
            job_parser.add_argument(flag, action="store_true")
        else:
            arg_type = {int: int, date: date.fromisoformat}.get(
                parameter.annotation, str
            )
            job_parser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )
    job_parser.set_defaults(handle=partial(_run_job, function))


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="txlake", description="Bulk RNA sequencing analytics on Spark."
    )
    parser.add_argument(
        "--master",
        help="such as local[8]; by default, the choice of spark-submit applies",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    run_parser = subparsers.add_parser(
        "run", help="Check sheets, set up their projects and run them."
    )
    run_parser.add_argument(
        "--data-dir", required=True, help="folder of the lab's tables"
    )
    run_parser.add_argument(
        "--out-dir", required=True, help="folder for the projects and their deliveries"
    )
    run_parser.add_argument(
        "-s",
        "--sheets",
        help="a sheet file or a folder of them, instead of the sheet table",
    )
    run_parser.add_argument(
        "-f",
        "--fastq-dir",
        help="a folder of FASTQ files, in addition to those in the file store",
    )
    run_parser.add_argument(
        "-p",
        "--prime-only",
        action="store_true",
        help="set projects up without running them",
    )
    run_parser.add_argument(
        "-r",
        "--resume",
        action="store_true",
        help="also continue projects that were set up earlier",
    )
    run_parser.add_argument(
        "--from-fastq",
        action="store_true",
        help="align and quantify the FASTQ files themselves",
    )
    run_parser.add_argument(
        "--fragment-model",
        action="store_true",
        help="with --from-fastq, use the full quantifier",
    )
    run_parser.add_argument(
        "--full-qc",
        action="store_true",
        help="add the screen, read details, duplicate tags, RNA metrics",
    )
    run_parser.add_argument(
        "--report-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    run_parser.set_defaults(handle=_run_projects)

    fpkm_parser = subparsers.add_parser(
        "fpkm", help="Turn count matrix files into .fpkm files."
    )
    fpkm_parser.add_argument("files", nargs="+")
    fpkm_parser.add_argument("--out-dir", help="default: beside each input")
    fpkm_parser.set_defaults(handle=_convert_to_fpkm)

    import_parser = subparsers.add_parser(
        "import", help="Add raw files to one of the lab's tables."
    )
    import_parser.add_argument("table", choices=IMPORTED_TABLES)
    import_parser.add_argument("path")
    import_parser.add_argument(
        "--data-dir", required=True, help="folder of the lab's tables"
    )
    import_parser.add_argument(
        "--species", help="the species or genome of a GTF or FASTA file"
    )
    import_parser.set_defaults(handle=_import_files)

    verify_parser = subparsers.add_parser(
        "verify", help="Check a received folder against its block digests."
    )
    verify_parser.add_argument("folder", help="the folder that holds delivery/")
    verify_parser.add_argument(
        "--digests",
        help="where the digests were written; default: they came with the folder",
    )
    verify_parser.set_defaults(handle=_verify)

    for name, function in all_jobs().items():
        _add_job_command(subparsers, name, function)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if (
        options.command == "import"
        and options.table in SPECIES_READERS
        and not options.species
    ):
        parser.error(f"importing {options.table} needs --species")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("txlake").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(options.master)
    with scratch_scope(spark):
        options.handle(spark, options)
