"""The scheduled batch job that publishes the training data.

Steps, in order:

1. read raw notes (all fifteen source columns required, extras ignored);
2. write rows with an unusable creation time or unreadable allocation JSON to
   the quarantine; only the former are left out of every later step;
3. replace the exploration set, partitioned by transit flag, year and month;
4. read back its non-transit partition; this written table also cuts the
   lineage, so a lost executor later in the job never recomputes the scan and
   classification;
5. build every spine month's mask in one plan and replace the mask snapshots
   (months no longer produced disappear);
6. give each eligible note in the period the stored mask of its previous month
   and replace the training set, partitioned by month;
7. append the statistics of the written training set to the log. A failure
   there is reported and does not undo the datasets.

Every write is an overwrite of a whole dataset through Spark's commit protocol,
so rerunning after a stop leaves each output as a single run would, except the
append-only log.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.operators import classify, masks, training
from ledgerflow.session import apply_job_settings
from ledgerflow.sources import store
from ledgerflow.sources.tables import conform_notes

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishSettings:
    """Where to publish and for which period."""

    output: str
    log_path: str
    months: int = masks.DEFAULT_MONTHS
    start: str | None = None
    end: str | None = None
    run_date: str | None = None
    user: str = training.DEFAULT_USER
    project: str = training.DEFAULT_PROJECT

    def paths(self) -> dict[str, str]:
        root = self.output.rstrip("/")
        return {name: f"{root}/{name}" for name in ("quarantine", "eda", "masks", "training")}


@dataclass
class PublishResult:
    training: DataFrame
    statistics_error: Exception | None = None


def publish_training_datasets(spark: SparkSession, raw_notes: DataFrame,
                              settings: PublishSettings) -> PublishResult:
    """Run the whole publish job on ``raw_notes`` and return the stored training set."""
    apply_job_settings(spark)
    paths = settings.paths()
    default_start, default_end = training.default_period()
    start, end = settings.start or default_start, settings.end or default_end

    notes = conform_notes(raw_notes)
    store.write_quarantine(classify.quarantined_notes(notes), paths["quarantine"])
    store.write_eda(classify.eda_notes(notes), paths["eda"])

    settled = store.scan_settled(spark, paths["eda"])
    eligible = classify.labelled_notes(settled)
    mask_table = masks.active_code_masks(eligible, masks.spine_months(settled), settings.months)
    store.write_masks(mask_table, paths["masks"])

    rows = training.period_filter(eligible, start, end)
    with_mask = masks.attach_prior_mask(rows, store.read_masks(spark, paths["masks"]))
    store.write_training(training.render_training(with_mask), paths["training"])
    published = store.read_training(spark, paths["training"])

    result = PublishResult(published)
    try:
        run_date = settings.run_date or dt.date.today().isoformat()
        stats = training.training_statistics(published, run_date, settings.user,
                                             settings.project)
        store.append_stats(stats, settings.log_path)
    except Exception as exc:  # the datasets stay published; the caller sees the error
        log.error("statistics of the published training set were not logged: %s", exc)
        result.statistics_error = exc
    return result
