"""Registry of the reports and streams exposed by the CLI, each bound to its input lakehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tripmill.lakehouse import Lakehouse
from tripmill.models import anomalies, demand, segments, trip_estimates
from tripmill.operators.curation import (
    filter_valid_trips,
    outlier_threshold,
    removal_rules,
)
from tripmill.plans import full_run, new_files, publish
from tripmill.quality import (
    audits,
    billing,
    evidence,
    hand_review,
    lineage,
    monitoring,
    policies,
    profiles,
    repeats,
    suggestions,
    thresholds,
    uploads,
)
from tripmill.reports import (
    clipped_mean,
    dashboard,
    fleet_use,
    revenue,
    route_mix,
    routes,
    settlement,
    zone_rank,
)
from tripmill.settings import Period
from tripmill.sources import landing
from tripmill.sources.manifests import repartition_by_workload
from tripmill.streaming import layers, monitors, resends


@dataclass(frozen=True)
class ReportInputs:
    """Input datasets and settings for reports. Each dataset is loaded lazily on access."""

    lake: Lakehouse

    @property
    def period(self) -> Period:
        return self.lake.settings.period

    @property
    def report_month(self) -> Period:
        return self.lake.settings.report_month

    @property
    def uploads(self) -> DataFrame:
        files = landing.list_uploads(
            self.lake.spark, self.lake.settings.upload_path, suffix=""
        )
        return repartition_by_workload(files).select("file_name", "path")

    @property
    def zones_if_loaded(self) -> DataFrame | None:
        return self.lake.zones.read() if self.lake.zones.release() else None

    @property
    def bronze(self) -> DataFrame:
        return self.lake.bronze.read()

    @property
    def kept(self) -> DataFrame:
        """The same trips as Silver but with all source columns, for reports that need zones or charges."""
        return filter_valid_trips(self.bronze, self.period)

    @property
    def silver(self) -> DataFrame:
        return self.lake.silver.read()


# Each key is the name of the function that runs the report against a data directory.
REPORTS: dict[str, Callable[[ReportInputs], DataFrame]] = {
    # Business questions and dashboard
    "answer_monthly_amount": lambda inputs: publish.mean_amount_by_month(inputs.lake),
    "answer_hourly_passengers": lambda inputs: publish.mean_passengers_by_hour(
        inputs.lake
    ),
    "hourly_extremes": lambda inputs: dashboard.compute_occupancy_extremes(
        inputs.lake.hourly_passengers.read()
    ),
    "dashboard_series": lambda inputs: dashboard.build_chart_series(
        inputs.lake.monthly_amount.read(), inputs.lake.hourly_passengers.read()
    ),
    "daily_rolling_metrics": lambda inputs: dashboard.build_daily_series(
        inputs.silver, inputs.period
    ),
    # Uploads, pipeline runs and Silver audits
    "validate_uploads": lambda inputs: uploads.validate_upload_files(inputs.uploads),
    "schema_drift_report": lambda inputs: uploads.detect_type_drift(inputs.uploads),
    "last_run": lambda inputs: full_run.summarize_run(inputs.lake),
    "handled_files": lambda inputs: new_files.handled_files(inputs.lake),
    "silver_preview": lambda inputs: audits.preview(inputs.silver),
    "silver_null_audit": lambda inputs: inputs.silver.agg(*audits.null_counts()),
    "silver_range_audit": lambda inputs: inputs.silver.agg(*audits.range_aggregates()),
    "silver_flag_audit": lambda inputs: inputs.silver.agg(*audits.flag_counts()),
    "retention_report": lambda inputs: audits.compute_retention(
        inputs.bronze, inputs.silver
    ),
    # Data profiling that supports the quality rules
    "null_passenger_breakdown": lambda inputs: evidence.count_null_passenger_trips(
        inputs.bronze
    ),
    "null_passenger_quantiles": lambda inputs: evidence.compute_null_passenger_quantiles(
        inputs.bronze
    ),
    "negative_amount_samples": lambda inputs: evidence.get_most_negative_totals(
        inputs.bronze
    ),
    "negative_amount_breakdown": lambda inputs: evidence.count_negative_totals_by_payment(
        inputs.bronze
    ),
    "zero_distance_profile": lambda inputs: evidence.profile_zero_distance_trips(
        inputs.bronze
    ),
    "anomaly_concentration": lambda inputs: evidence.compute_anomaly_concentration(
        inputs.bronze
    ),
    "rule_impact": lambda inputs: policies.count_rejections_by_rule(
        inputs.bronze, removal_rules(inputs.period)
    ),
    "phantom_rule_sensitivity": lambda inputs: policies.count_removals_by_cutoff(
        inputs.bronze, inputs.period
    ),
    "policy_comparison": lambda inputs: policies.count_removals_by_policy(
        inputs.bronze, policies.cleaning_policies(inputs.period)
    ),
    "policy_metric_bias": lambda inputs: policies.compute_metric_bias(inputs.silver),
    "column_profile": lambda inputs: profiles.profile_numeric_columns(inputs.bronze),
    "approx_column_cardinality": lambda inputs: profiles.estimate_cardinalities(
        inputs.bronze
    ),
    "approx_segment_quantiles": lambda inputs: profiles.estimate_segment_quantiles(
        inputs.kept
    ),
    "frequent_amounts": lambda inputs: profiles.find_frequent_totals(inputs.silver),
    "amount_threshold": lambda inputs: outlier_threshold(
        inputs.silver, inputs.lake.settings.outliers
    ),
    "zone_amount_outliers": lambda inputs: thresholds.zone_outliers(
        inputs.kept, inputs.lake.settings.outliers.quantile
    ),
    "stratified_review_sample": lambda inputs: hand_review.sample_by_anomaly(
        inputs.bronze
    ),
    "suggest_quality_rules": lambda inputs: suggestions.suggest_rules(inputs.kept),
    # Reconciliation and monitoring
    "source_file_reconciliation": lambda inputs: lineage.compute_file_lineage(
        inputs.bronze, inputs.period
    ),
    "file_month_mismatch": lambda inputs: lineage.count_by_file_and_pickup_month(
        inputs.bronze
    ),
    "duplicate_trips": lambda inputs: repeats.find_duplicate_records(inputs.bronze),
    "reversal_matching": lambda inputs: billing.match_reversals(inputs.bronze),
    "fare_reconciliation": lambda inputs: billing.count_billing_discrepancies(
        inputs.bronze
    ),
    "daily_quality_alerts": lambda inputs: monitoring.compute_daily_alerts(
        inputs.bronze, inputs.period
    ),
    "vendor_feed_gaps": lambda inputs: monitoring.find_feed_gaps(
        inputs.bronze, inputs.period
    ),
    "monthly_distribution_drift": lambda inputs: monitoring.compute_distribution_drift(
        inputs.silver
    ),
    "late_trips": lambda inputs: monitors.late_trips_by_load(inputs.lake),
    # Business reports
    "monthly_fleet_revenue": lambda inputs: revenue.compute_fleet_revenue(
        inputs.silver
    ),
    "monthly_amount_growth": lambda inputs: revenue.compute_component_growth(
        inputs.kept
    ),
    "monthly_amount_settlement": lambda inputs: settlement.compute_as_of_metrics(
        inputs.silver
    ),
    "net_monthly_amount": lambda inputs: settlement.compute_net_means(
        inputs.bronze, inputs.period
    ),
    "clipped_monthly_amount": lambda inputs: clipped_mean.compute_sigma_clipped_means(
        inputs.silver
    ),
    "mix_adjusted_monthly_amount": lambda inputs: route_mix.compute_mix_adjusted_means(
        inputs.kept, inputs.period
    ),
    "weekday_hour_occupancy": lambda inputs: fleet_use.compute_weekly_occupancy(
        inputs.silver
    ),
    "peak_concurrent_trips": lambda inputs: fleet_use.compute_daily_peak_concurrency(
        inputs.silver, inputs.period
    ),
    "borough_flows": lambda inputs: routes.compute_borough_flows(
        inputs.kept, inputs.lake.zones.read()
    ),
    "top_routes_by_month": lambda inputs: routes.find_busiest_routes(inputs.kept),
    "zone_flow_rank": lambda inputs: zone_rank.rank_zones(inputs.kept),
    # Models
    "impute_passenger_count": lambda inputs: trip_estimates.estimate_passengers(
        inputs.kept, inputs.report_month.start
    ),
    "imputed_hourly_passengers": lambda inputs: trip_estimates.completed_occupancy(
        inputs.kept, inputs.report_month
    ),
    "expected_amount_model": lambda inputs: trip_estimates.expect_amounts(
        inputs.kept, inputs.report_month.start
    ),
    "dispute_risk_model": lambda inputs: trip_estimates.score_dispute_risk(
        inputs.kept, inputs.report_month.start
    ),
    "hourly_trip_forecast": lambda inputs: demand.forecast_last_week(
        inputs.kept, inputs.period
    ),
    "trip_segments": lambda inputs: segments.cluster_trips(inputs.silver),
    "trip_anomaly_scores": lambda inputs: anomalies.score_trips(
        inputs.kept, inputs.zones_if_loaded
    ),
}

FEED_STREAMS = {
    "curate_silver": layers.curate_feed,
    "monthly_amount": layers.maintain_monthly_amount,
    "hourly_passengers": layers.maintain_hourly_passengers,
    "quality_windows": monitors.watch_quality,
    "late_trips": monitors.watch_lateness,
    "drop_resent_trips": resends.drop_resends,
}
