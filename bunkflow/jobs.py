"""Registry of the jobs exposed by the CLI."""

from bunkflow.plans import nightly
from bunkflow.plans.analytics import beds, guests, services
from bunkflow.plans.audits import conflicts, integrity
from bunkflow.plans.bookings import admission, linking, rebooking
from bunkflow.plans.clients import housekeeping
from bunkflow.plans.documents import migration, upkeep
from bunkflow.plans.generation import dataset, traffic
from bunkflow.plans.models import conversion, forecast, offers, segments
from bunkflow.plans.reports import front_desk
from bunkflow.plans.requests import merging, parsing
from bunkflow.plans.tables import (
    archiving,
    changes,
    copying,
    corrections,
    operations,
    splitting,
)
from bunkflow.plans.warehouse import loading, maintenance, publishing, refresh, revenue
from bunkflow.streaming import boards

JOBS = (
    # Reports
    front_desk.stay_details,
    front_desk.client_stays,
    front_desk.client_reservations,
    front_desk.current_residence,
    front_desk.current_residents,
    front_desk.stays_by_comfort,
    front_desk.checkins_by_day,
    front_desk.clients_by_gender,
    front_desk.clients_per_employee,
    front_desk.reservations_last_month,
    front_desk.reservations_per_client,
    front_desk.export_reports,
    # Tables
    operations.list_table,
    operations.list_table_desc,
    operations.project_keys,
    operations.lookup_by_key,
    operations.lookup_by_composite_key,
    changes.append_rows,
    changes.update_by_key,
    changes.update_by_composite_key,
    changes.shift_start_date,
    changes.delete_by_key,
    changes.delete_by_composite_key,
    changes.chain_table_changes,
    copying.stage_source_tables,
    copying.export_table_json,
    copying.copy_source_database,
    copying.compare_snapshots,
    corrections.apply_corrections,
    corrections.correct_rows,
    archiving.archive_history,
    splitting.split_by_hostel,
    # Nightly load
    nightly.run_nightly_load,
    # Bookings
    admission.admit_booking_requests,
    rebooking.rebook_reservations,
    linking.link_reservations_to_stays,
    # Client records
    housekeeping.merge_duplicate_clients,
    housekeeping.erase_clients,
    # Request log
    parsing.validate_requests,
    merging.merge_stay_changes,
    merging.apply_requests,
    merging.lookup_at_request_time,
    # Warehouse
    loading.dim_date,
    loading.dim_client,
    loading.dim_employee,
    loading.dim_hostel,
    loading.dim_comfort,
    loading.dim_room,
    loading.dim_seat,
    loading.dim_service,
    loading.fact_accommodation,
    loading.fact_reservation,
    loading.fact_service_usage,
    loading.build_warehouse,
    loading.resume_warehouse_load,
    publishing.publish_warehouse,
    maintenance.merge_client_history,
    refresh.refresh_dimensions,
    refresh.refresh_stay_facts,
    refresh.refresh_all_facts,
    maintenance.record_cancellations,
    maintenance.extend_calendar,
    revenue.close_monthly_revenue,
    revenue.revenue_rollup,
    revenue.revenue_by_day_type,
    # Documents
    migration.doc_hostel,
    migration.doc_employee,
    migration.doc_client,
    migration.doc_pricing,
    migration.doc_reservation,
    migration.doc_accommodation,
    migration.stay_services,
    migration.build_documents,
    migration.export_documents,
    upkeep.refresh_stay_documents,
    upkeep.audit_documents,
    upkeep.seat_summary_from_documents,
    upkeep.service_sales_from_documents,
    # Synthetic data
    dataset.gen_employees,
    dataset.gen_clients,
    dataset.gen_hostels,
    dataset.gen_rooms,
    dataset.gen_seats,
    dataset.gen_prices,
    dataset.gen_services,
    dataset.gen_reservations,
    dataset.gen_accommodations,
    dataset.gen_service_usage,
    dataset.gen_dataset,
    traffic.gen_requests,
    # Audits
    integrity.audit_references,
    integrity.audit_booking_rules,
    integrity.warehouse_dropped_stays,
    integrity.reconcile_service_costs,
    conflicts.overbooked_rooms,
    conflicts.double_booked_seats,
    conflicts.duplicate_stays,
    integrity.quarantine_orphans,
    # Analytics
    beds.eligible_seats,
    beds.free_seats_for_dates,
    beds.monthly_occupancy,
    beds.assign_seats_to_stays,
    beds.front_desk_sheet,
    beds.room_vacancies,
    beds.client_trips,
    guests.client_lifetime_value,
    guests.cohort_retention,
    guests.reservation_conversion_rates,
    services.top_services_per_hostel,
    services.service_bundles,
    services.prices_to_renew,
    guests.approx_distinct_guests,
    guests.approx_bill_quantiles,
    guests.approx_frequent_clients,
    guests.roommate_pairs,
    guests.roommate_groups,
    guests.duplicate_client_cards,
    guests.hostel_flow_rank,
    # Models
    conversion.predict_reservation_conversion,
    forecast.forecast_checkins,
    segments.segment_clients,
    offers.recommend_services,
    # Streaming
    boards.stream_checkins_by_day,
    boards.stream_request_counts,
    boards.stream_client_upserts,
    boards.stream_table_changes,
    boards.stream_stay_bills,
    boards.stream_reservation_conversion,
    boards.stream_seat_status,
)
