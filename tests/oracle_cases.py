"""Jobs whose result is stated in SQL beside them: (name, job, sql)."""

from kestrel.plans import ads, behavior, catalog, cells, exports, reports, shoppers, visits
from kestrel.plans import logs, text, traffic
from kestrel.plans import sensors as s
from kestrel.plans import orders as o

CASES = [
    ("hot_items", behavior.hot_items_batch, behavior.HOT_ITEMS_SQL),
    ("category_pv_uv", behavior.category_pv_uv, behavior.CATEGORY_PV_UV_SQL),
    ("behavior_new_flags", behavior.behavior_new_flags, behavior.BEHAVIOR_NEW_FLAGS_SQL),
    ("behavior_dedup", behavior.behavior_dedup, behavior.BEHAVIOR_DEDUP_SQL),
    ("cart_buy_interval_join", behavior.cart_buy_interval_join, behavior.CART_BUY_INTERVAL_JOIN_SQL),
    ("buy_items_with_titles", behavior.buy_items_with_titles, behavior.BUY_ITEMS_WITH_TITLES_SQL),
]

CASES += [
    ("user_activity_union", o.user_activity_union, o.USER_ACTIVITY_UNION_SQL),
    ("user_running_spend", o.user_running_spend, o.USER_RUNNING_SPEND_SQL),
    ("user_spend_having", o.user_spend_having, o.USER_SPEND_HAVING_SQL),
    ("biggest_order_per_user", o.biggest_order_per_user, o.BIGGEST_ORDER_PER_USER_SQL),
    ("category_average_money", o.category_average_money, o.CATEGORY_AVERAGE_MONEY_SQL),
    ("category_distinct_stats", o.category_distinct_stats, o.CATEGORY_DISTINCT_STATS_SQL),
    ("order_grouping_sets", o.order_grouping_sets, o.ORDER_GROUPING_SETS_SQL),
    ("order_rollup", o.order_rollup, o.ORDER_ROLLUP_SQL),
    ("order_cube", o.order_cube, o.ORDER_CUBE_SQL),
    ("buyers_without_review", o.buyers_without_review, o.BUYERS_WITHOUT_REVIEW_SQL),
    ("reviewers_who_ordered", o.reviewers_who_ordered, o.REVIEWERS_WHO_ORDERED_SQL),
    ("unreviewed_order_rows", o.unreviewed_order_rows, o.UNREVIEWED_ORDER_ROWS_SQL),
    ("order_review_cogroup", o.order_review_cogroup, o.ORDER_REVIEW_COGROUP_SQL),
    ("order_review_same_window", o.order_review_same_window, o.ORDER_REVIEW_SAME_WINDOW_SQL),
    ("order_auto_review", o.order_auto_review, o.ORDER_AUTO_REVIEW_SQL),
    ("order_changelog", o.order_changelog, o.ORDER_CHANGELOG_SQL),
    ("latest_orders", o.latest_orders, o.LATEST_ORDERS_SQL),
    ("sales_dashboard", o.sales_dashboard, o.SALES_DASHBOARD_SQL),
]

CASES += [
    ("log_etl", logs.log_etl, logs.LOG_ETL_SQL),
    ("log_hits_per_minute", logs.log_hits_per_minute, logs.LOG_HITS_PER_MINUTE_SQL),
    ("hot_pages", logs.hot_pages_batch, logs.HOT_PAGES_SQL),
    ("log_route_by_keyword", logs.log_route_by_keyword, logs.LOG_ROUTE_BY_KEYWORD_SQL),
    ("traffic_totals", traffic.traffic_totals, traffic.TRAFFIC_TOTALS_SQL),
    ("traffic_top", traffic.traffic_top, traffic.TRAFFIC_TOP_SQL),
    ("traffic_route_by_prefix", traffic.traffic_route_by_prefix, traffic.TRAFFIC_ROUTE_BY_PREFIX_SQL),
    ("word_count", text.word_count, text.WORD_COUNT_SQL),
    ("char_count", text.char_count, text.CHAR_COUNT_SQL),
    ("inverted_index", text.inverted_index, text.INVERTED_INDEX_SQL),
]

CASES += [
    ("sensor_alert_jump", s.sensor_alert_jump, s.SENSOR_ALERT_JUMP_SQL),
    ("sensor_rolling_min", s.sensor_rolling_min, s.SENSOR_ROLLING_MIN_SQL),
    ("sensor_latest_hash", s.sensor_latest_hash, s.SENSOR_LATEST_HASH_SQL),
    ("sensor_trailing_minute", s.sensor_trailing_minute, s.SENSOR_TRAILING_MINUTE_SQL),
    ("sensor_trailing_rows", s.sensor_trailing_rows, s.SENSOR_TRAILING_ROWS_SQL),
    ("sensor_window_assign", s.sensor_window_assign, s.SENSOR_WINDOW_ASSIGN_SQL),
    ("sensor_window_stats", s.sensor_window_stats_batch, s.SENSOR_WINDOW_STATS_SQL),
    ("sensor_sliding_avg", s.sensor_sliding_avg, s.SENSOR_SLIDING_AVG_SQL),
    ("sensor_monotone_windows", s.sensor_monotone_windows, s.SENSOR_MONOTONE_WINDOWS_SQL),
    ("sensor_sessions", s.sensor_sessions, s.SENSOR_SESSIONS_SQL),
    ("sensor_count_window_tumbling", s.sensor_count_window_tumbling, s.SENSOR_COUNT_WINDOW_TUMBLING_SQL),
    ("sensor_count_window_sliding", s.sensor_count_window_sliding, s.SENSOR_COUNT_WINDOW_SLIDING_SQL),
    ("sensor_late_rows", s.sensor_late_rows_batch, s.SENSOR_LATE_ROWS_SQL),
    ("sensor_allowed_lateness", s.sensor_allowed_lateness_batch, s.SENSOR_ALLOWED_LATENESS_SQL),
]

CASES += [
    ("product_index_sync", catalog.product_index_sync_batch, catalog.PRODUCT_INDEX_SYNC_SQL),
    ("product_upsert", catalog.product_upsert, catalog.PRODUCT_UPSERT_SQL),
    ("product_patch", catalog.product_patch, catalog.PRODUCT_PATCH_SQL),
    ("product_delete", catalog.product_delete, catalog.PRODUCT_DELETE_SQL),
    ("product_get", catalog.product_get, catalog.PRODUCT_GET_SQL),
    ("search_all", catalog.search_all, catalog.SEARCH_ALL_SQL),
    ("search_range", catalog.search_range, catalog.SEARCH_RANGE_SQL),
    ("search_facets", catalog.search_facets, catalog.SEARCH_FACETS_SQL),
]

CASES += [
    ("visit_actions_clean", visits.visit_actions_clean, visits.VISIT_ACTIONS_CLEAN_SQL),
    ("hot_categories", visits.hot_categories, visits.HOT_CATEGORIES_SQL),
    ("hot_categories_weighted", visits.hot_categories_weighted, visits.HOT_CATEGORIES_WEIGHTED_SQL),
    ("hot_category_sessions", visits.hot_category_sessions, visits.HOT_CATEGORY_SESSIONS_SQL),
    ("page_conversion", visits.page_conversion, visits.PAGE_CONVERSION_SQL),
    ("ad_clicks_clean", ads.ad_clicks_clean, ads.AD_CLICKS_CLEAN_SQL),
    ("top_ads_per_area", ads.top_ads_per_area, ads.TOP_ADS_PER_AREA_SQL),
    ("ad_blacklist", ads.ad_blacklist_batch, ads.AD_BLACKLIST_SQL),
    ("ad_daily_counts", ads.ad_daily_counts_batch, ads.AD_DAILY_COUNTS_SQL),
    ("ad_recent_trend", ads.ad_recent_trend, ads.AD_RECENT_TREND_SQL),
]

CASES += [
    ("behavior_cells_put", cells.behavior_cells_put, cells.BEHAVIOR_CELLS_PUT_SQL),
    ("behavior_cells_get", cells.behavior_cells_get, cells.BEHAVIOR_CELLS_GET_SQL),
]

CASES += [
    ("tag_counts_exactly_once", text.tag_counts_batch, text.TAG_COUNTS_SQL),
]

CASES += [
    ("ad_clicks_quarantine", ads.ad_clicks_quarantine_rows, ads.AD_CLICKS_QUARANTINE_SQL),
    ("inverted_index_long", text.inverted_index_rows, text.INVERTED_INDEX_LONG_SQL),
    ("current_category_totals", o.current_category_totals, o.CURRENT_CATEGORY_TOTALS_SQL),
    ("hot_items_ten_seconds", behavior.hot_items_ten_seconds, behavior.HOT_ITEMS_TEN_SECONDS_SQL),
]

CASES += [
    ("brand_daily_funnel", shoppers.brand_daily_funnel, shoppers.BRAND_DAILY_FUNNEL_SQL),
    ("buy_prices_at_purchase", shoppers.buy_prices_at_purchase, shoppers.BUY_PRICES_AT_PURCHASE_SQL),
    ("cart_outcomes", shoppers.cart_outcomes, shoppers.CART_OUTCOMES_SQL),
    ("city_daily_sales", shoppers.city_daily_sales, shoppers.CITY_DAILY_SALES_SQL),
    ("visitor_retention", shoppers.visitor_retention, shoppers.VISITOR_RETENTION_SQL),
    ("hot_search_keywords", visits.hot_search_keywords, visits.HOT_SEARCH_KEYWORDS_SQL),
    ("behavior_cells_copy", cells.behavior_cells_copy, cells.BEHAVIOR_CELLS_COPY_SQL),
    ("behavior_cells_delete", cells.behavior_cells_delete, cells.BEHAVIOR_CELLS_DELETE_SQL),
    ("post_cells_key_scan", cells.post_cells_key_scan, cells.POST_CELLS_KEY_SCAN_SQL),
]

CASES += [
    ("daily_report", reports.daily_report, reports.DAILY_REPORT_SQL),
    ("catalogue_offer_changes", reports.catalogue_offer_changes, reports.CATALOGUE_OFFER_CHANGES_SQL),
    ("hottest_of_sessions", s.hottest_of_sessions, s.HOTTEST_OF_SESSIONS_SQL),
    ("order_exports_xml_shape", exports.order_exports_xml_shape, exports.ORDER_EXPORTS_XML_SHAPE_SQL),
]
