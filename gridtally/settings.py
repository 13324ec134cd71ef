"""Defaults shared by the operators.

All of them are parameters of the functions that use them; these are only the
values a caller gets when it passes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Business time zone of the fleet (UTC+05:30, no daylight saving).
BUSINESS_TZ = "Asia/Kolkata"

# Constant tags written on stored totals and run log rows.
SOLAR_FLAG = "solar"
TOTALS_TYPE = "OnGrid_report_metrics"
LOG_TYPE = "OnGrid_report_metrics_log"
STATUS_SUCCESS = "success"
STATUS_FAILURE = "failure"

# Energy columns of a daily total, in kWh, in their stored order.
KWH_COLUMNS = (
    "PV_kWh",
    "OP_kWh",
    "Grid_to_load_kWh",
    "PV_to_grid_kWh",
    "PV_to_load_kWh",
    "Total_Load_kWh",
)

# Counter columns (kWh) and the Wh names they take before differencing.
COUNTER_WH_NAMES = (
    ("ENERGY_TODAY_AC", "OP_Wh"),
    ("ENERGY_EXP_IN", "Grid_to_load_Wh"),
    ("ENERGY_EXP_OUT", "PV_to_grid_Wh"),
)


@dataclass(frozen=True)
class EnergyParams:
    """Parameters of the daily energy computation.

    capacity_kw: system capacity used for the believable-step ceiling.
    ceiling_factor: multiple of the capacity-based step allowed per sample.
    first_hour, end_hour: local daylight window, end excluded.
    interval_sample: rows at the end of the ordered batch used to detect the
        sampling interval.
    gap_tolerance: a gap above tolerance * interval is an outage.
    digits: rounding digits of the kWh output.
    tz: business time zone.
    rows_per_segment: a device-day holding more kept rows than this is split
        into time slices so that no single task holds it whole.
    max_split_keys: upper bound on the number of split device-days that are
        broadcast; above it the split plan is joined by a shuffle instead.
    """

    capacity_kw: float = 3.3
    ceiling_factor: float = 20.0
    first_hour: int = 5
    end_hour: int = 19
    interval_sample: int = 100
    gap_tolerance: float = 1.3
    digits: int = 3
    tz: str = BUSINESS_TZ
    rows_per_segment: int = 2_000_000
    max_split_keys: int = 200_000

    def with_(self, **changes) -> "EnergyParams":
        return replace(self, **changes)
