"""Splitting hot device-days into time slices changes no result."""

import os

import pytest

from gridtally import fleet
from gridtally.plans.daily import daily_energy, energy_context, kept_samples
from gridtally.settings import EnergyParams
from tests.helpers import spark_pandas, normalized_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_split_equals_unsplit(spark, data_dir, folder):
    samples = fleet.samples(spark, os.path.join(data_dir, folder))
    whole = spark_pandas(daily_energy(samples, "QXOG", EnergyParams()))
    cut = spark_pandas(daily_energy(samples, "QXOG", EnergyParams(rows_per_segment=37)))
    assert normalized_rows(whole, whole.columns) == normalized_rows(cut, whole.columns)


def test_split_rows_equal(spark, data_dir):
    samples = fleet.samples(spark, os.path.join(data_dir, "sf0.01"))
    cols = ["seq", "Topic", "createdAt", "gap_s", "elapsed_s", "OP_Wh_clean", "OP_Wh_recovery", "ceiling_wh"]
    out = []
    for params in (EnergyParams(), EnergyParams(rows_per_segment=25, max_split_keys=5)):
        kept = kept_samples(samples, "QXOG", params)
        out.append(spark_pandas(energy_context(kept, params).select(*cols)))
    assert normalized_rows(out[0], cols) == normalized_rows(out[1], cols)
