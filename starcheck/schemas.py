"""Explicit schemas for the input tables. Readers in this package never infer one from values."""

CUSTOMER = "cust_code string, cust_name string, region string"
ORDER_LINE = (
    "order_no string, cust_code string, qty bigint, amt bigint,"
    " ordered_at timestamp_ntz, loaded_at timestamp_ntz"
)
SALE = "datekey string, product string, manufacturer string, filled_amt bigint"
PRODUCT = (
    "product string, brand string, manufacturer string, atc string, ingredient string"
)
CLASS_MAP = "atc string, item_class_group string"

SHEET_ROW_KEY = ("sheet_id", "row_no")
SHEET_COLUMNS = (
    "ingredient",
    "product",
    "brand",
    "manufacturer",
    "atc",
    "pack_size",
    "unit_price",
)
SHEET_CELL = "struct<text_value: string, int_value: bigint, float_value: double>"

INPUT_TABLES = {
    "stg_customer": CUSTOMER,
    "dim_customer": CUSTOMER,
    "fct_order_line": ORDER_LINE,
    "raw_market_sales": f"{SALE}, delivery_id bigint, received_at timestamp_ntz",
    "stg_product_master": PRODUCT,
    "map_atc_group": CLASS_MAP,
    "product_master_patch": f"patch_id bigint, {PRODUCT}, submitted_at timestamp_ntz",
    "product_sheet_rows": ", ".join(
        [
            "sheet_id bigint",
            "row_no int",
            *(f"{name} {SHEET_CELL}" for name in SHEET_COLUMNS),
        ]
    ),
    "upload_files": "file_path string, modified_at timestamp_ntz, content binary",
    "load_jobs": (
        "job_id bigint, target_table string, source_tables array<string>,"
        " proc_name string, proc_args string"
    ),
    "load_log": (
        "run_id bigint, job_id bigint, step string, status string, message string,"
        " logged_at timestamp_ntz"
    ),
    "procedure_params": (
        "proc_name string, param_no int, param_name string, type_name string, max_length int,"
        " has_default_value boolean"
    ),
}
