"""A cohort: the raw drops of one source folder and the plans built on them.

:class:`Cohort` memoises the lazy plans every job shares (landed rows, typed
snapshots, the token map, masked tables) so that the jobs compose them instead
of rebuilding them, and so that one job's plan references each scan once.
Nothing here is computed until a job runs an action.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from cohortflow import settings
from cohortflow.operators import features as feat
from cohortflow.operators import drift, privacy, stays
from cohortflow.sources import landing, snapshot
from cohortflow.sources.tables import CHILD_TABLES, CLINICAL_TABLES, read_table, spec_for
from cohortflow.sources.typed import typed

PRESETS = {"full": privacy.FULL_SHIFT, "reference": privacy.REFERENCE_SHIFT}


@dataclass
class Cohort:
    spark: SparkSession
    root: str
    secret: str | None = None
    today: _dt.date | str | None = None
    max_days: int = 365
    _cache: dict = field(default_factory=dict, repr=False)

    def _memo(self, key, build):
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]

    # --- raw and landed -------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return self._memo(("raw", name), lambda: read_table(self.spark, self.root, name))

    def append_months(self, name: str) -> list[str]:
        return self._memo(("appended", name), lambda: landing.append_months(self.raw(name)))

    def landed(self, name: str) -> DataFrame:
        spec = spec_for(name)
        return self._memo(
            ("landed", name),
            lambda: landing.landed_rows(
                self.raw(name), spec, self.append_months(name) if spec.key else None
            ),
        )

    def landed_tables(self, names=tuple(CLINICAL_TABLES)) -> dict[str, DataFrame]:
        return {n: self.landed(n) for n in names}

    # --- snapshots ------------------------------------------------------
    def cutoff(self, cutoff: str | None = None, names=tuple(CLINICAL_TABLES)) -> str:
        # Landing keeps a row of every valid month, so their names are all it takes.
        key = ("cutoff", cutoff, tuple(names))
        return self._memo(key, lambda: snapshot.resolve_cutoff(
            {n: landing.valid_month_rows(self.raw(n)) for n in names}, cutoff))

    def months(self, names: tuple[str, ...]) -> list[str]:
        """All landed months of the given tables, in order."""
        return snapshot.landed_month_list({n: landing.valid_month_rows(self.raw(n)) for n in names})

    def snapshot(self, name: str, cutoff: str) -> DataFrame:
        """Landed rows of the months up to ``cutoff``; later months are not read at all."""
        return self._memo(("snapshot", name, cutoff), lambda: landing.landed_rows(
            snapshot.select_as_of(self.raw(name), cutoff), spec_for(name)))

    def typed_snapshot(self, name: str, cutoff: str) -> DataFrame:
        return typed(self.snapshot(name, cutoff), spec_for(name))

    # --- de-identification ---------------------------------------------
    def resolved_secret(self) -> str:
        return settings.resolve_secret(self.spark, self.secret)

    def resolved_today(self) -> _dt.date:
        return settings.resolve_today(self.spark, self.today)

    def token_map(self, cutoff: str) -> DataFrame:
        return self._memo(
            ("tokens", cutoff),
            lambda: privacy.token_map(self.snapshot("patients", cutoff), self.resolved_secret(), self.max_days),
        )

    def masked(self, name: str, cutoff: str, preset: str = "full") -> DataFrame:
        shift = PRESETS[preset][name]
        spec = spec_for(name)

        def build():
            rows = self.typed_snapshot(name, cutoff)
            if name == "patients":
                return privacy.mask_patients(rows, spec, self.resolved_secret(), cutoff, self.max_days, shift)
            return privacy.mask_child(rows, spec, self.token_map(cutoff), cutoff, shift)

        return self._memo(("masked", name, cutoff, preset), build)

    def masked_all_cutoffs(self, name: str, months: list[str], preset: str = "full") -> DataFrame:
        """Masked rows of ``name`` for every cutoff in ``months`` at once.

        One scan, one token join and one explode replace a separate plan per
        cutoff; downstream operators group by ``(as_of, patient_token)``.
        """
        last = months[-1]
        shift = PRESETS[preset][name]
        spec = spec_for(name)
        if name == "patients":
            base = self.masked(name, last, preset)
        else:
            base = privacy.mask_child(
                self.typed_snapshot(name, last), spec, self.token_map(last), last, shift,
                carry_first_month=True,
            )
        return privacy.expand_cutoffs(base, spec, months, shift)

    def masked_tables(self, cutoff: str, preset: str = "full") -> dict[str, DataFrame]:
        return {n: self.masked(n, cutoff, preset) for n in ("patients", *CHILD_TABLES)}

    # --- features -------------------------------------------------------
    def labels(self, cutoff: str) -> DataFrame:
        return self._memo(("labels", cutoff), lambda: stays.label_patients(self.masked("encounters", cutoff)))

    def features(self, cutoff: str, keep_row_key: bool = False) -> DataFrame:
        return self._memo(("features", cutoff, keep_row_key), lambda: features_from_masked(
            self.masked("patients", cutoff),
            self.masked("encounters", cutoff),
            self.masked("conditions", cutoff),
            self.resolved_today(),
            keep_row_key,
        ))

    def features_all_cutoffs(self, months: list[str], keep_row_key: bool = False) -> DataFrame:
        """The feature table of every cutoff in ``months``, with a leading ``as_of`` column.

        Encounters and conditions are added up per patient and month before
        anything is repeated per cutoff; only the label compares whole stays
        within each cutoff, since a late delivery may change which stay is next.
        """
        row_key = feat.ROW_KEY if keep_row_key else ()
        masked = (self.masked(n, months[-1]) for n in ("patients", "encounters", "conditions"))
        periods = drift.feature_periods(
            *masked, self.resolved_today(), keep=("patient_token", "first_encounter", "last_encounter", *row_key))
        labels = stays.label_patients(self.masked_all_cutoffs("encounters", months), by=("as_of", "patient_token"))
        return drift.features_at_cutoffs(periods, labels, months, row_key)


def features_from_masked(
    patients: DataFrame,
    encounters: DataFrame,
    conditions: DataFrame,
    today: _dt.date,
    keep_row_key: bool = False,
    by: tuple[str, ...] = ("patient_token",),
) -> DataFrame:
    """The 17-column feature table from the three masked tables.

    With ``by=("as_of", "patient_token")`` the inputs hold several cutoffs and
    the result has a leading ``as_of`` column.
    """
    keep = tuple(c for c in by if c != "patient_token")
    return feat.assemble_features(
        feat.demographics(patients, today, keep),
        feat.encounter_stats(encounters, by),
        feat.condition_counts(conditions, by),
        stays.label_patients(encounters, by=by),
        keep_row_key=keep_row_key,
        by=by,
    )
