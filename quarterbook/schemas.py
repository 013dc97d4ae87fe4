"""Table and stage schemas, and column groups shared across jobs."""

AMOUNT_TYPE = "decimal(15,2)"
TOTAL_TYPE = "decimal(25,2)"

KEY = "registry_id"
PERIOD_COLUMNS = ("year", "quarter")
STATEMENT_KEY = (KEY, *PERIOD_COLUMNS)
ATTRIBUTES = ("cnpj", "legal_name", "modality", "state")
LINE_TEXT_COLUMNS = ("account", "description", "opening_amount", "amount")

# Default values stored in the warehouse for attributes missing from the registry.
UNKNOWN_DEFAULTS = {
    "legal_name": "DESCONHECIDO",
    "modality": "Desconhecida",
    "state": "IND",
}

# Maximum column widths, in characters, guaranteed to consumers of the insurer dimension.
COLUMN_WIDTHS = {
    "registry_id": 20,
    "cnpj": 20,
    "legal_name": 255,
    "modality": 100,
    "state": 2,
}

_ATTRIBUTE_FIELDS = "cnpj string, legal_name string, modality string, state string"

INSURERS_SCHEMA = f"registry_id string, {_ATTRIBUTE_FIELDS}"
CONSOLIDATED_SCHEMA = f"registry_id string, year int, quarter int, amount {AMOUNT_TYPE}"
EXPENSES_SCHEMA = f"id bigint, {CONSOLIDATED_SCHEMA}"
ENRICHED_SCHEMA = f"line_id bigint, registry_row bigint, {CONSOLIDATED_SCHEMA}, {_ATTRIBUTE_FIELDS}, cnpj_valid boolean"
SUMMARY_SCHEMA = f"legal_name string, state string, total {TOTAL_TYPE}"
EXTRACT_SCHEMA = f"{EXPENSES_SCHEMA}, {_ATTRIBUTE_FIELDS}"

TABLE_SCHEMAS = {
    "listings": "page_id bigint, url string, fetched_at timestamp, status int, html string",
    "archives": "file_name string, landed_at timestamp, content binary",
    "registry_files": "file_name string, snapshot_date date, content binary",
    "ledger_lines": (
        "line_id bigint, delivery_id bigint, landed_at timestamp, year int, quarter int, "
        "registry_id string, account string, description string, opening_amount string, "
        "amount string"
    ),
    "insurer_registry": f"row_no bigint, {INSURERS_SCHEMA}, trade_name string, registered_on string",
    "insurers": INSURERS_SCHEMA,
    "expenses": EXPENSES_SCHEMA,
    "api_requests": (
        "request_id bigint, requested_at timestamp, route string, search_term string, "
        "page string, page_size string, insurer_ref string"
    ),
}
