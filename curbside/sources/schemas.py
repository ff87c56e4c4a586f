"""The declared schema of each source table, with columns in source file order."""

SCHEMAS = {
    "country": """
        country_id bigint, country string, iso_currency string, iso_country string,
        city_id bigint, city string, city_population string""",
    "franchise": """
        franchise_id bigint, first_name string, last_name string, city string, country string,
        e_mail string, phone_number string""",
    "pos_location": """
        location_id bigint, placekey string, location string, city string, region string,
        iso_country_code string, country string, latitude double, longitude double""",
    "menu": """
        menu_id bigint, menu_type_id bigint, menu_type string, truck_brand_name string,
        menu_item_id bigint, menu_item_name string, item_category string, item_subcategory string,
        cost_of_goods_usd decimal(38,4), sale_price_usd decimal(38,4),
        menu_item_health_metrics_obj string""",
    "truck": """
        truck_id bigint, menu_type_id bigint, primary_city string, region string,
        iso_region string, country string, iso_country_code string, franchise_flag bigint,
        year bigint, make string, model string, ev_flag bigint, franchise_id bigint,
        truck_opening_date date""",
    "order_header": """
        order_id bigint, truck_id bigint, location_id double, customer_id bigint,
        discount_id string, shift_id bigint, shift_start_time string, shift_end_time string,
        order_channel string, order_ts timestamp_ntz, served_ts string, order_currency string,
        order_amount decimal(38,4), order_tax_amount string, order_discount_amount string,
        order_total decimal(38,4), loaded_at timestamp_ntz""",
    "order_detail": """
        order_detail_id bigint, order_id bigint, menu_item_id bigint, discount_id string,
        line_number bigint, quantity bigint, unit_price decimal(38,4), price decimal(38,4),
        order_item_discount_amount string""",
    "customer_loyalty": """
        customer_id bigint, first_name string, last_name string, city string, country string,
        postal_code string, preferred_language string, gender string, favourite_brand string,
        marital_status string, children_count string, sign_up_date date, birthday_date date,
        e_mail string, phone_number string""",
    "customer_transactions": """
        transaction_id bigint, customer_id bigint, terminal_id bigint, tx_datetime timestamp_ntz,
        tx_amount double, tx_time_seconds bigint, tx_time_days bigint, tx_fraud int,
        tx_fraud_scenario int""",
    "test_configs": """
        test_id bigint, source_table string, target_table string, group_columns string,
        tgt_group_columns string, measure_columns string, tgt_measure_columns string,
        date_column string, tgt_date_column string, threshold double, active_ind string""",
    "metric_history": """
        id string, full_table_name string, column_name string, metric_name string,
        metric_type string, metric_value double, source_value string, bucket_start timestamp_ntz,
        bucket_end timestamp_ntz, bucket_duration_hours int, updated_at timestamp_ntz,
        dimension string, dimension_value string, metric_properties string,
        created_at timestamp_ntz""",
    "column_snapshots": """
        column_state_id string, full_column_name string, full_table_name string,
        column_name string, data_type string, ordinal_position int, detected_at timestamp_ntz,
        created_at timestamp_ntz""",
    "run_results": """
        model_execution_id string, unique_id string, invocation_id string, generated_at string,
        created_at timestamp_ntz, name string, message string, status string,
        resource_type string, test_type string, execution_time double, execute_started_at string,
        execute_completed_at string, rows_affected bigint, full_refresh boolean,
        compiled_code string, failures bigint, thread_id string, materialization string,
        adapter_response string, depends_on_nodes array<string>,
        node struct<database_name: string, schema_name: string, alias: string,
                    materialization: string, owner: string, tags: array<string>>,
        invocation struct<job_id: string, job_name: string, job_run_id: string,
                          run_started_at: string, run_completed_at: string>""",
    "pages": "page_id bigint, url string, html string",
}

# Columns that are delivered as JSON text and stored as variant values in the raw zone.
JSON_COLUMNS = {"menu": ("menu_item_health_metrics_obj",)}
