"""Metering and billing parameters, gathered in one frozen object."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class MeterConfig:
    """Rates, thresholds and constants used by ingest, rollups and billing.

    The defaults are the published rates of the metering service: 2.50 USD per
    utilization-weighted GPU hour, 0.10 USD per GB-hour of mean memory above a
    16 GB allowance, and a 5% cluster overhead on every bill.
    """

    gpu_rate_per_hour: float = 2.50
    memory_overage_rate_per_gb_hour: float = 0.10
    memory_allowance_gb: float = 16.0
    cluster_overhead_rate: float = 0.05

    # Device capacity and the time one sample stands for.
    gpu_memory_total_gb: float = 24.0
    sample_duration_seconds: float = 60.0

    # usage_category: below low -> 'low', below high -> 'medium', else 'high'.
    usage_low_threshold: float = 20.0
    usage_high_threshold: float = 80.0

    # Per-sample workload type: >= training 'Training', >= inference 'Inference',
    # >= data processing 'Data Processing', otherwise 'Idle'.
    training_threshold: float = 80.0
    inference_threshold: float = 20.0
    data_processing_threshold: float = 5.0

    # Work hours: Monday to Friday, whole hours first..last inclusive, on the
    # wall clock of report_time_zone (UTC unless a site zone is given).
    work_hour_first: int = 9
    work_hour_last: int = 18
    report_time_zone: str = "UTC"

    # Owners used by billing when no scheduler mapping exists / a job is unmatched.
    default_user: str = "demo_user"
    unknown_user: str = "unknown"
    default_cluster: str = "Cluster-1"
    default_job_type: str = "training"

    # The job id that marks samples taken while no job ran.
    idle_job_id: str = "0"

    # Decimal places the raw utilization carries; exact sums are taken at this scale.
    utilization_decimals: int = 4


DEFAULT_CONFIG = MeterConfig()
