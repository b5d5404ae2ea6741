"""Reference SQL kept beside the jobs: one independent statement per job, for cross-checks.

Each ``sql/<job>.sql`` states what a job returns in plain SQL over the landed
feed tables registered as views under their feed names. The test suite runs
them on an embedded engine and compares the results with the Spark jobs.

Jobs that stamp rows with the time they ran (``ingestion_date``,
``created_date``) have their statement under ``sql/audited``: it states every
other column, and the comparison leaves the time stamps out.
"""

from __future__ import annotations

from importlib import resources

AUDIT_COLUMNS = ("ingestion_date", "created_date")


def _folder(audited: bool):
    folder = resources.files("pitwall.plans") / "sql"
    return folder / "audited" if audited else folder


def available(audited: bool = False) -> list[str]:
    """Names of jobs that have a reference statement."""
    return sorted(p.name[:-4] for p in _folder(audited).iterdir() if p.name.endswith(".sql"))


def statement(name: str, audited: bool = False) -> str:
    """The reference statement of one job."""
    return (_folder(audited) / f"{name}.sql").read_text()
