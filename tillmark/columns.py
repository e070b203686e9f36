"""Column names and keys shared across the library."""

HOUSEHOLD = "hshd_id"
CONVERTED_HOUSEHOLD = "converted_hshd_id"
BASKET = "transaction_fid"
STORE = "store_id"
WEEK = "fis_week_id"
QUARTER = "fis_quarter_id"
YEAR = "fis_year"
CATEGORY = "category"
BRAND = "brand"
SPEND = "net_spend_amt"
QUANTITY = "item_qty"
TRANSACTION_TIME = "transaction_ts"
LOAD_TIME = "loaded_ts"
ROW_ID = "row_id"
MODEL = "model_name"

# A brand name can occur in several categories; an item is a brand within one of them.
ITEM_KEYS = (CATEGORY, BRAND)
# A slice is one category in one quarter. Brands are compared within a slice.
SLICE_KEYS = (CATEGORY, QUARTER)
BRAND_QUARTER_KEYS = (CATEGORY, BRAND, QUARTER)
BRAND_PAIR_KEYS = ("brand_x", "brand_y")
# A week can be booked to two quarters, so the store-week key includes the quarter.
STORE_WEEK_KEYS = (QUARTER, WEEK, STORE)

# Features known before growth is observed. Models may use only these, to avoid target leakage.
MODEL_INPUTS = (
    "numstores",
    "preperiod_sps",
    "preperiod_sales",
    "item_count",
    "age_quarters",
    "price_index",
    "promo_share",
    "online_share",
    "prior_growth",
)
TARGET_COLUMNS = ("target_sales", "target_cagr_sales")
