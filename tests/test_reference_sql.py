"""Every job that has a reference statement returns the same rows as that statement.

Runs on a regular data set and on the small "odd" set, whose tables carry
nulls, repeated rows and repeated keys. Jobs that write one folder per race
many times over use the smallest regular data set to keep the suite quick.
"""

import os

import pytest

from pitwall import jobs
from pitwall.plans import reference_sql
from tests.helpers import assert_same_rows

WRITE_HEAVY = {"process_delivery", "refresh_presentation", "standings_rebuild_check",
               "driver_standings_incremental", "race_results", "load_all_deliveries",
               "race_results_rebuild", "ingest_batch"}


def _cases(names):
    return [(name, data_set) for name in names
            for data_set in (("sf0.001" if name in WRITE_HEAVY else "sf0.01"), "odd")]


@pytest.mark.parametrize("name,data_set", _cases(reference_sql.available()))
def test_job_matches_reference_sql(spark, data_root, name, data_set):
    data_dir = os.path.join(data_root, data_set)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, reference_sql.statement(name), data_dir)


# Stream jobs need a landing zone first; their statements are used where that is set up.
BATCH_AUDITED = [n for n in reference_sql.available(audited=True) if hasattr(jobs, n)]


@pytest.mark.parametrize("name,data_set", _cases(BATCH_AUDITED))
def test_time_stamped_job_matches_reference_sql(spark, data_root, name, data_set):
    data_dir = os.path.join(data_root, data_set)
    df = getattr(jobs, name)(spark, data_dir)
    kept = [c for c in df.columns if c not in reference_sql.AUDIT_COLUMNS]
    assert_same_rows(df.select(*kept), reference_sql.statement(name, audited=True), data_dir)
