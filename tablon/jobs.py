"""Registry of CLI jobs, grouped by subject."""

from tablon.models.advertisers import advertiser_segments, professional_advertiser_model
from tablon.models.reviews import review_sentiment_model, review_topics
from tablon.models.valuations import (
    advertiser_value_profiles,
    explained_property_values,
    nightly_rate_model,
    property_valuation_model,
    vehicle_valuation_model,
)
from tablon.plans.adverts.advertisers import (
    advertiser_identity_groups,
    advertiser_profiles,
)
from tablon.plans.adverts.dwellings import same_dwelling_groups
from tablon.plans.adverts.history import advert_price_history
from tablon.plans.adverts.quality import advert_domain_check, street_types
from tablon.plans.adverts.verticals import combine_verticals
from tablon.plans.crawl.health import (
    monitor_crawl_health,
    place_error_rates,
    response_outcomes,
    run_epochs,
)
from tablon.plans.crawl.page_text import page_first_text
from tablon.plans.crawl.paging import failure_runs, paging_cut
from tablon.plans.crawl.planning import missing_pages, place_slugs, plan_place_requests
from tablon.plans.crawl.routing import route_run_outputs
from tablon.plans.customers.acquisition import (
    acquisition_leads,
    customer_prescreen,
    top_leads_by_city,
)
from tablon.plans.customers.churn import churn_warnings
from tablon.plans.customers.declarations import declaration_gaps
from tablon.plans.customers.quotes import photo_adjusted_quote
from tablon.plans.customers.retention import (
    retention_offers,
    travel_offer_routes,
    unknown_assets,
)
from tablon.plans.delivery.batches import (
    advert_json_batches,
    deliver_advert_batches,
    delivery_efficiency,
    replay_failed_batches,
)
from tablon.plans.delivery.documents import advert_missing_keys, load_advert_documents
from tablon.plans.delivery.refusals import resend_refused_adverts
from tablon.plans.listings.changes import crawl_listing_changes, recrawl_priorities
from tablon.plans.listings.coverage import (
    crawl_capture_ratio,
    minimal_place_cover,
    place_overlap,
)
from tablon.plans.listings.current import upsert_current_listings
from tablon.plans.listings.exports import (
    export_field_completeness,
    pseudonymous_listings,
    reload_listing_exports,
)
from tablon.plans.listings.harvest import harvest_listings_csv, harvest_renamed_listings
from tablon.plans.listings.keys import (
    listing_key_census,
    loose_key_conflicts,
    loose_key_listings,
    loose_key_quotes,
)
from tablon.plans.listings.load import load_listings_table, load_new_responses
from tablon.plans.listings.quarantine import unreadable_responses
from tablon.plans.listings.takeover import import_results_folder
from tablon.plans.market.demand import price_cut_response, used_supply_demand
from tablon.plans.market.estimates import (
    approx_distinct_listings,
    approx_heavy_advertisers,
    approx_portal_overlap,
    approx_price_quartiles,
)
from tablon.plans.market.holiday_lets import (
    amenity_premiums,
    holiday_vs_long_let,
    owner_concentration,
    stay_costs,
)
from tablon.plans.market.maps import listing_hotspots, listing_price_map
from tablon.plans.market.price_index import repeat_price_index
from tablon.plans.market.supply import (
    daily_active_supply,
    kpi_rollup,
    market_by_month,
    time_on_market,
)
from tablon.plans.reviews.scores import review_score_trend, review_summary
from tablon.plans.reviews.words import complaint_terms, review_top_terms
from tablon.plans.valuation.holiday_lets import holiday_let_comparables
from tablon.plans.valuation.properties import (
    nearest_comparables,
    property_comparables,
    rental_yields,
    valuation_linear,
)
from tablon.plans.valuation.used_items import (
    depreciation_curves,
    depreciation_slopes,
    launch_price_check,
    trimmed_reference_prices,
    used_item_appraisal,
)
from tablon.streaming.adverts import stream_current_adverts, stream_retention_alerts
from tablon.streaming.batches import stream_advert_batches
from tablon.streaming.crawls import stream_crawl_progress, stream_failure_runs
from tablon.streaming.health import stream_health_windows
from tablon.streaming.listings import stream_listings
from tablon.streaming.reconciliation import stream_response_reconciliation

JOBS_BY_SUBJECT = {
    "Crawl planning and health": [
        place_slugs,
        plan_place_requests,
        paging_cut,
        failure_runs,
        missing_pages,
        route_run_outputs,
        response_outcomes,
        place_error_rates,
        monitor_crawl_health,
        run_epochs,
        page_first_text,
    ],
    "Holiday listings": [
        harvest_listings_csv,
        harvest_renamed_listings,
        import_results_folder,
        load_listings_table,
        load_new_responses,
        unreadable_responses,
        upsert_current_listings,
        reload_listing_exports,
        export_field_completeness,
        pseudonymous_listings,
        loose_key_listings,
        loose_key_quotes,
        loose_key_conflicts,
        listing_key_census,
        crawl_capture_ratio,
        place_overlap,
        minimal_place_cover,
        crawl_listing_changes,
        recrawl_priorities,
    ],
    "Delivery": [
        load_advert_documents,
        advert_missing_keys,
        deliver_advert_batches,
        replay_failed_batches,
        resend_refused_adverts,
        delivery_efficiency,
        advert_json_batches,
    ],
    "Adverts and advertisers": [
        advert_domain_check,
        street_types,
        combine_verticals,
        advert_price_history,
        same_dwelling_groups,
        advertiser_profiles,
        advertiser_identity_groups,
    ],
    "Customers": [
        unknown_assets,
        retention_offers,
        churn_warnings,
        travel_offer_routes,
        photo_adjusted_quote,
        acquisition_leads,
        top_leads_by_city,
        customer_prescreen,
        declaration_gaps,
    ],
    "Valuation": [
        property_comparables,
        nearest_comparables,
        valuation_linear,
        rental_yields,
        holiday_let_comparables,
        used_item_appraisal,
        trimmed_reference_prices,
        launch_price_check,
        depreciation_slopes,
        depreciation_curves,
    ],
    "Markets": [
        kpi_rollup,
        market_by_month,
        daily_active_supply,
        time_on_market,
        used_supply_demand,
        price_cut_response,
        stay_costs,
        amenity_premiums,
        owner_concentration,
        holiday_vs_long_let,
        listing_price_map,
        listing_hotspots,
        repeat_price_index,
        approx_distinct_listings,
        approx_price_quartiles,
        approx_heavy_advertisers,
        approx_portal_overlap,
    ],
    "Reviews": [
        review_summary,
        review_score_trend,
        review_top_terms,
        complaint_terms,
    ],
    "Learned models": [
        property_valuation_model,
        explained_property_values,
        vehicle_valuation_model,
        nightly_rate_model,
        advertiser_value_profiles,
        professional_advertiser_model,
        advertiser_segments,
        review_sentiment_model,
        review_topics,
    ],
    "Streams": [
        stream_listings,
        stream_health_windows,
        stream_failure_runs,
        stream_crawl_progress,
        stream_response_reconciliation,
        stream_advert_batches,
        stream_current_adverts,
        stream_retention_alerts,
    ],
}

JOBS = {job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs}
