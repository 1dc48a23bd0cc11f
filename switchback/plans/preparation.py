"""Resumable pipeline from ZIP exports to the activity summary. Completed stages are skipped on restart."""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from switchback.functions.parsing import decode_utf8
from switchback.functions.sql import alias_columns
from switchback.operators.copies import fingerprint
from switchback.operators.enrich import DEFAULT_ENRICHMENT, EnrichmentSettings
from switchback.plans.enrichment import (
    ACTIVITY_SUMMARY_TABLE,
    ENRICHED_TABLE_BY_FORMAT,
    store_enriched,
    store_summary,
)
from switchback.plans.ingest import GPX_FILES, POINTS, build_points, extract_archives
from switchback.plans.results import JobResult, report
from switchback.schemas import ENRICHED_POINT, GPX_FILE, MEASURED_POINT, SUMMARY
from switchback.sources import filesystem
from switchback.sources.tables import read_parquet

_ENRICHED = ENRICHED_TABLE_BY_FORMAT["parquet"]
_SCHEMAS = {
    GPX_FILES: GPX_FILE,
    POINTS: MEASURED_POINT,
    _ENRICHED: ENRICHED_POINT,
    ACTIVITY_SUMMARY_TABLE: SUMMARY,
}
_SEAL = "_FINISHED-"


class PreparationPipeline:
    """Run extraction, point building, enrichment and summary stages, each writing one table under `output_dir`.

    After writing its table, a stage adds a completion marker named with a digest of its input and settings.
    A stage is skipped only if its marker matches the current digest, and it requires a marker on its upstream
    table. Partial output is therefore rebuilt, as is everything downstream of new archives or changed settings.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        settings: EnrichmentSettings = DEFAULT_ENRICHMENT,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.settings = settings

    def run(self, archives: DataFrame) -> JobResult:
        """Bring all four stages up to date and return the summary with per-stage metrics."""
        results = {
            "extract": self.extract(archives),
            "build_points": self.build_points(),
            "enrich": self.enrich(),
            "summarise": self.summarise(),
        }
        return report(
            "preparation",
            results["summarise"].table,
            **{name: result.metrics for name, result in results.items()},
        )

    def extract(self, archives: DataFrame) -> JobResult:
        """Extract the archives. Changes are detected by ID, path and upload time, without reading the contents."""
        input_fingerprint = archives.selectExpr(
            fingerprint("archive_id", "archive_path", "uploaded_at")
        ).first()[0]
        return self._stage(
            GPX_FILES,
            tuple(input_fingerprint),
            lambda: extract_archives(archives, self.output_dir),
        )

    def build_points(self) -> JobResult:
        """Build the point table from the extracted files. Non-UTF-8 files are treated as invalid documents."""
        files, upstream_digest = self._sealed(GPX_FILES)
        documents = files.select(
            *alias_columns(source_path="file_name", gpx_xml=decode_utf8("content"))
        )
        max_jump_m = self.settings.max_jump_m
        return self._stage(
            POINTS,
            (upstream_digest, max_jump_m),
            lambda: build_points(documents, self.output_dir, max_jump_m=max_jump_m),
        )

    def enrich(self) -> JobResult:
        """Enrich the points, breaking timestamp ties by document order."""
        measured_points, upstream_digest = self._sealed(POINTS)
        points = measured_points.selectExpr(
            "*", "struct(trk_idx, seg_idx, pt_idx) AS row_no"
        )
        return self._stage(
            _ENRICHED,
            (upstream_digest, self.settings),
            lambda: store_enriched(points, self.output_dir, self.settings),
        )

    def summarise(self) -> JobResult:
        """Summarise the enriched points."""
        enriched, upstream_digest = self._sealed(_ENRICHED)
        return self._stage(
            ACTIVITY_SUMMARY_TABLE,
            (upstream_digest,),
            lambda: store_summary(enriched, self.output_dir),
        )

    def _stage(
        self, table_name: str, inputs: tuple, job: Callable[[], JobResult]
    ) -> JobResult:
        digest = hashlib.sha256(repr(inputs).encode()).hexdigest()
        if self._seal_of(table_name) == digest:
            return JobResult(self._read(table_name), {"skipped": True})
        result = job()
        filesystem.touch(self.spark, f"{self.output_dir}/{table_name}/{_SEAL}{digest}")
        return result

    def _sealed(self, table_name: str) -> tuple[DataFrame, str]:
        digest = self._seal_of(table_name)
        if digest is None:
            raise FileNotFoundError(
                f"The stage that writes {self.output_dir}/{table_name} has not finished"
            )
        return self._read(table_name), digest

    def _seal_of(self, table_name: str) -> str | None:
        names = filesystem.list_folder_names(
            self.spark, f"{self.output_dir}/{table_name}"
        )
        return next(
            (name.removeprefix(_SEAL) for name in names if name.startswith(_SEAL)), None
        )

    def _read(self, table_name: str) -> DataFrame:
        return read_parquet(
            self.spark,
            f"{self.output_dir}/{table_name}",
            _SCHEMAS[table_name],
            f"the table {table_name}",
        )
