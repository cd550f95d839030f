"""Name of each job with reference SQL, mapped to the job."""

from skyledger.plans.ancillary import jobs as ancillary
from skyledger.plans.segments import jobs as segments
from skyledger.plans.vouchers import jobs as vouchers
from skyledger.streaming import ancillary as ancillary_streams
from skyledger.streaming import daily_fees, late_loads

JOBS = {
    "eligible_documents": segments.eligible_documents,
    "calendar_parts": segments.calendar_parts,
    "advance_purchase": segments.advance_purchase_days,
    "advance_purchase_exact": segments.advance_purchase_exact_days,
    "market_type": segments.market_type,
    "market_leg": segments.market_leg,
    "routing_endpoints": segments.routing_endpoints,
    "market_journey": segments.market_journey,
    "directional_leg": segments.directional_leg,
    "trip_type": segments.trip_type,
    "pax_type": segments.pax_type,
    "connection_type": segments.connection_type,
    "tickets_by_month_market": segments.tickets_by_month_market,
    "agent_revenue_share": segments.agent_revenue_share,
    "top_routings_by_revenue": segments.top_routings_by_revenue,
    "weekly_sales_trend": segments.weekly_sales_trend,
    "advance_purchase_profile": segments.advance_purchase_profile,
    "refunds_by_channel": segments.refunds_by_channel,
    "codeshare_revenue_split": segments.codeshare_revenue_split,
    "hub_reach": segments.hub_reach,
    "revenue_by_market_leg_month": segments.revenue_by_market_leg_month,
    "booking_pace": segments.booking_pace,
    "segment_quarantine": segments.segment_quarantine,
    "ticket_totals": segments.ticket_totals,
    "fee_revenue_at_latest_rate": ancillary.fee_revenue_at_latest_rate,
    "fees_in_window": ancillary.fees_in_window,
    "rates_to_currency": ancillary.rates_to_currency,
    "passenger_legs": ancillary.passenger_legs,
    "consolidate_fees": ancillary.consolidate_fees,
    "attach_itinerary": ancillary.attach_itinerary,
    "attach_channels": ancillary.attach_channels,
    "attach_flight_type": ancillary.attach_flight_type,
    "convert_fees": ancillary.convert_fees,
    "ancillary_revenue_fact": ancillary.ancillary_revenue_fact,
    "ancillary_monthly_check": ancillary.ancillary_monthly_check,
    "fee_attach_rate": ancillary.fee_attach_rate,
    "fees_without_passenger": ancillary.fees_without_passenger,
    "fees_missing_rate": ancillary.fees_missing_rate,
    "unmapped_channels": ancillary.unmapped_channels,
    "fee_waiver_rate": ancillary.fee_waiver_rate,
    "passenger_trips": ancillary.passenger_trips,
    "fx_rate_gaps": ancillary.fx_rate_gaps,
    "no_show_rate_by_leg": ancillary.no_show_rate_by_leg,
    "fee_bundles": ancillary.fee_bundles,
    "voucher_dates": vouchers.voucher_dates,
    "currency_pair_rates": vouchers.currency_pair_rates,
    "voucher_market": vouchers.voucher_market,
    "approved_sales": vouchers.approved_sales,
    "flown_legs": vouchers.flown_legs,
    "link_redemptions": vouchers.link_redemptions,
    "voucher_flown_report": vouchers.voucher_flown_report,
    "net_of_tax": vouchers.net_of_tax,
    "voucher_redemption_rate": vouchers.voucher_redemption_rate,
    "voucher_data_issues": vouchers.voucher_data_issues,
    "days_to_redeem": vouchers.days_to_redeem,
    "voucher_breakage": vouchers.voucher_breakage,
    "voucher_cohort_redemption": vouchers.voucher_cohort_redemption,
    "voucher_liability": vouchers.voucher_liability,
    "passenger_legs_stream": ancillary_streams.passenger_legs_stream,
    "daily_fee_revenue_stream": daily_fees.daily_fee_revenue_stream,
    "late_load_share": late_loads.late_load_share,
}
