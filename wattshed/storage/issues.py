"""Atomic publishing of CSV reports as numbered releases, called issues.

Each publish attempt reserves a new number and writes to ``issue_<number>``, leaving published data untouched.
The final step commits a manifest listing each file's size and SHA-256. Readers load only the files in the
manifest, so they never see output from failed attempts or late writes from zombie tasks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.period import Period
from wattshed.sources import Layer
from wattshed.storage import csv_reports, files
from wattshed.storage.commit_log import CommitLog, Entry


class CorruptIssueError(RuntimeError):
    """Raised when a published file is missing or has been modified."""


@dataclass(frozen=True)
class Issue:
    """An issue's folder and manifest. The manifest holds ``issue_no``, ``about`` (metadata) and ``reports``."""

    spark: SparkSession
    folder: str
    manifest: Entry

    @property
    def number(self) -> int:
        return self.manifest["issue_no"]

    def add(
        self, report_df: DataFrame, layer: Layer, measure: str, period: Period
    ) -> None:
        """Write a report to this uncommitted issue and record it in the manifest."""
        name = csv_reports.report_name(layer, measure, period)
        csv_reports.write_report(
            report_df, self.folder, layer, measure, period, replace=False
        )
        file_sizes = files.list_file_sizes(self.spark, f"{self.folder}/{name}")
        part_sizes = {
            part: size
            for part, size in sorted(file_sizes.items())
            if part.startswith("part-")
        }
        self.manifest["reports"][name] = {
            "layer": layer.name,
            "measure": measure,
            "headings": csv_reports.with_headings(report_df, layer).schema.toDDL(),
            "columns": report_df.columns,
            "files": part_sizes,
            "sha256": self._digests(
                [f"{self.folder}/{name}/{part}" for part in part_sizes]
            ),
        }

    def reports(self) -> dict[tuple[str, str], DataFrame]:
        """Verify and read the files in the manifest, returning the reports keyed by (layer, measure)."""
        report_dfs = {}
        for name, report in self.manifest["reports"].items():
            folder = f"{self.folder}/{name}"
            if (
                not report["files"].items()
                <= files.list_file_sizes(self.spark, folder).items()
            ):
                raise CorruptIssueError(
                    f"{folder} no longer holds the files that were published"
                )
            part_paths = [f"{folder}/{part}" for part in report["files"]]
            if "sha256" in report and self._digests(part_paths) != report["sha256"]:
                raise CorruptIssueError(
                    f"a file in {folder} has been edited since it was published"
                )
            df = csv_reports.read_parts(self.spark, part_paths, report["headings"])
            report_dfs[report["layer"], report["measure"]] = df.toDF(*report["columns"])
        return report_dfs

    def _digests(self, paths: list[str]) -> dict[str, str]:
        """Return SHA-256 digests keyed by file name. Executors hash the files, and only the digests are collected."""
        files_df = self.spark.read.format("binaryFile").load(paths)
        return dict(
            sorted(
                files_df.select(
                    F.substring_index("path", "/", -1), F.sha2("content", 256)
                ).collect()
            )
        )


class IssueStore:
    """Manages the issues in a folder. Earlier issues stay readable, so publishing never disrupts active readers."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._log = CommitLog(spark, folder)

    def current(self) -> Issue | None:
        """Return the most recently committed issue, or None if nothing has been published."""
        manifest = self._log.entry(self._log.version())
        return manifest and self._issue(manifest)

    def history(self) -> list[Issue]:
        """Return the published issues in commit order."""
        return [
            self._issue(self._log.entry(version))
            for version in range(1, self._log.version() + 1)
        ]

    @contextmanager
    def publishing(self, **metadata: str | None) -> Iterator[Issue]:
        """Yield a new issue to add reports to, and commit it if the block exits without an error.

        If another issue was committed in the meantime, it remains current and ``CommitConflict`` is raised.
        """
        version = self._log.version()
        issue = self._issue(
            {"issue_no": self._claim_number(), "about": metadata, "reports": {}}
        )
        yield issue
        self._log.commit(issue.manifest, after=version)

    def reinstate(self, number: int) -> None:
        """Roll back to an earlier issue after verifying its files. Later issues keep their numbers."""
        history = self.history()
        issue = next((issue for issue in history if issue.number == number), None)
        if issue is None:
            raise ValueError(f"issue {number} was never published in {self._folder}")
        issue.reports()
        self._log.commit(issue.manifest, after=len(history))

    def _issue(self, manifest: Entry) -> Issue:
        return Issue(self._spark, self._path(manifest["issue_no"]), manifest)

    def _path(self, number: int) -> str:
        return f"{self._folder}/issue_{number:04d}"

    def _claim_number(self) -> int:
        matches = (
            re.fullmatch(r"issue_(\d+)", name)
            for name in files.list_file_sizes(self._spark, self._folder)
        )
        candidates = count(
            max((int(match[1]) for match in matches if match), default=0) + 1
        )
        return next(
            number
            for number in candidates
            if files.create_if_absent(self._spark, f"{self._path(number)}/_CLAIMED")
        )
