"""Run the jobs from the command line. Each prints its metrics as one line of JSON."""

from __future__ import annotations

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import SparkSession

from switchback.operators.enrich import DEFAULT_ENRICHMENT, EnrichmentSettings
from switchback.operators.routes import DEFAULT_MARKER_COUNT
from switchback.operators.selection import DEFAULT_ROUTE_COUNT, Selection
from switchback.plans import enrichment, ingest, publishing
from switchback.plans.preparation import PreparationPipeline
from switchback.plans.results import JobResult
from switchback.queries import catalogue
from switchback.scratch import temporary_tables
from switchback.session import build_session
from switchback.sources.archives import list_gpx_archives
from switchback.sources.gpx import read_gpx_documents
from switchback.sources.point_csv import read_enriched
from switchback.sources.tables import read_tables, store_table, stream_table
from switchback.streaming.ingest import ArchiveExtraction, GpxIngest, SummaryUpserts
from switchback.streaming.monitoring import HourlyFixes, LiveHeatmap
from switchback.streaming.standings import GroupStandings
from switchback.streaming.tracks import LiveTrackTotals, RecordingSessions

# Stream name -> (job class, streaming source table, *static tables).
_STREAMS = {
    "archives": (ArchiveExtraction, "gpx_archives"),
    "documents": (GpxIngest, "gpx_documents"),
    "revisions": (SummaryUpserts, "point_revisions", "track_points"),
    "tracks": (LiveTrackTotals, "gps_fixes"),
    "sessions": (RecordingSessions, "gps_fixes"),
    "hours": (HourlyFixes, "gps_fixes"),
    "heatmap": (LiveHeatmap, "gps_fixes"),
    "standings": (GroupStandings, "track_points", "activity_uploads", "athletes"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        with temporary_tables(spark):
            print(json.dumps(args.job(spark, args).metrics))
    except (FileNotFoundError, FileExistsError, ingest.BadDocumentsError) as error:
        raise SystemExit(f"switchback: {error}") from error


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return ingest.extract_archives(
        list_gpx_archives(spark, args.input), args.output, args.files_dir
    )


def _run_points(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return ingest.build_point_dataset(
        read_gpx_documents(spark, args.input), args.output, strict=args.strict
    )


def _run_enrich(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return enrichment.enrich_point_files(
        spark, args.input, args.output, _build_enrichment_settings(args), args.format
    )


def _run_summarise(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return enrichment.store_summary(
        read_enriched(spark, args.input, args.format), args.output
    )


def _run_prepare(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    return PreparationPipeline(
        spark, args.output, _build_enrichment_settings(args)
    ).run(list_gpx_archives(spark, args.input))


def _run_report(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    enriched = read_enriched(
        spark,
        args.enriched
        or f"{args.input}/{enrichment.ENRICHED_TABLE_BY_FORMAT[args.format]}",
        args.format,
    )
    selection = Selection(
        args.types, tuple(args.distance_km), tuple(args.dplus_m), tuple(args.duration_h)
    )
    summary = enrichment.read_summary(spark, args.input)
    return publishing.publish_report(
        summary, enriched, args.output, selection, args.markers, args.routes
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    path = f"{args.output}/{args.name}"
    table = store_table(catalogue()[args.name](spark, args.input), path)
    return JobResult(table, {"path": path, "n_rows": table.count()})


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> JobResult:
    job_class, source_table, *static_tables = _STREAMS[args.name]
    job = job_class(
        spark,
        f"{args.output}/{args.name}",
        *read_tables(spark, args.input, *static_tables),
    )
    table = job.run(stream_table(spark, args.input, source_table), args.every)
    return JobResult(table, {"path": job.store_dir, "n_rows": table.count()})


def _build_enrichment_settings(args: argparse.Namespace) -> EnrichmentSettings:
    return EnrichmentSettings(
        args.window, args.epsilon_m, args.max_jump_m, args.time_zone
    )


def _strip_trailing_slashes(path: str) -> str:
    return path.rstrip("/") or path


def _build_parser() -> argparse.ArgumentParser:
    enrichment_parser = argparse.ArgumentParser(add_help=False)
    enrichment_parser.add_argument(
        "--window",
        type=int,
        default=DEFAULT_ENRICHMENT.window,
        help="points in the altitude median",
    )
    enrichment_parser.add_argument(
        "--epsilon-m",
        type=float,
        default=DEFAULT_ENRICHMENT.epsilon_m,
        help="rise that is noise",
    )
    enrichment_parser.add_argument(
        "--max-jump-m",
        type=float,
        default=DEFAULT_ENRICHMENT.max_jump_m,
        help="step that is a jump",
    )
    enrichment_parser.add_argument(
        "--time-zone",
        default=DEFAULT_ENRICHMENT.time_zone,
        help="zone of the calendar dates",
    )
    format_parser = argparse.ArgumentParser(add_help=False)
    format_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="of the enriched table",
    )

    parser = argparse.ArgumentParser(prog="switchback", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(
        name: str,
        job,
        description: str,
        input_help: str,
        *parents: argparse.ArgumentParser,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.add_argument("input", help=input_help)
        subparser.add_argument(
            "output",
            type=_strip_trailing_slashes,
            help="folder under which the job keeps its tables",
        )
        subparser.set_defaults(job=job)
        return subparser

    add_command(
        "prepare",
        _run_prepare,
        "go from ZIP exports to the summary, resuming",
        "ZIP file or folder",
        enrichment_parser,
    )
    extract = add_command(
        "extract",
        _run_extract,
        "unpack ZIP exports into the GPX store",
        "ZIP file or folder",
    )
    extract.add_argument(
        "--files-dir", help="also write the GPX files, one by one, to this folder"
    )
    points = add_command(
        "points",
        _run_points,
        "turn GPX files into the point table and CSV",
        "folder tree of GPX files",
    )
    points.add_argument(
        "--strict",
        action="store_true",
        help="fail on a bad document instead of setting it aside",
    )
    add_command(
        "enrich",
        _run_enrich,
        "turn point CSV into the enriched table",
        "CSV file or folder",
        enrichment_parser,
        format_parser,
    )
    add_command(
        "summarise",
        _run_summarise,
        "store one row per activity",
        "enriched table",
        format_parser,
    )

    report = add_command(
        "report",
        _run_report,
        "write the tables of the explorer page",
        "folder with the summary",
        format_parser,
    )
    report.add_argument(
        "--enriched", help="the enriched table, if it does not lie beside the summary"
    )
    report.add_argument(
        "--types", nargs="*", help="short labels to keep; by default all"
    )
    for range_option in ("--distance-km", "--dplus-m", "--duration-h"):
        report.add_argument(
            range_option,
            nargs=2,
            type=float,
            default=(None, None),
            metavar=("MIN", "MAX"),
        )
    report.add_argument(
        "--markers", type=int, default=DEFAULT_MARKER_COUNT, help="starts on the map"
    )
    report.add_argument(
        "--routes", type=int, default=DEFAULT_ROUTE_COUNT, help="routes on the map"
    )

    query = add_command(
        "query",
        _run_query,
        "store the result of a ready-made query",
        "folder of input tables",
    )
    query.add_argument(
        "name", choices=sorted(catalogue()), metavar="name", help="one of %(choices)s"
    )
    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current as input files arrive",
        "folder of input tables",
    )
    stream.add_argument("name", choices=list(_STREAMS))
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )
    return parser
