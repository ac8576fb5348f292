"""Reference SQL (DuckDB dialect) for the core jobs, used by the tests as an independent
statement of each result over the same tables registered as views under their names.

Each constant is one complete query named for what it computes. Shared steps are written
once as CTE text and composed into the queries below.
"""

from __future__ import annotations

from stockflow.functions.text import NULL_TOKENS
from stockflow.sources.layouts import ORDER_TEXT_COLUMNS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)
_NUMBER = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def _strip(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _number(c: str) -> str:
    s = _strip(c)
    return f"(CASE WHEN regexp_matches({s}, {_NUMBER}) THEN CAST({s} AS DOUBLE) END)"


_PLATFORM_CTE = """
header_fields AS (
  SELECT file_id, header,
    CASE WHEN upper(header) LIKE '%FNSKU%' OR upper(header) LIKE '%FULFILLMENT CENTER%' THEN 'Amazon'
         WHEN upper(header) LIKE '%ORDER ITEM ID%' OR upper(header) LIKE '%FSN%' THEN 'Flipkart'
         WHEN upper(header) LIKE '%SUB ORDER NO%' THEN 'Meesho' ELSE 'Unknown' END AS platform,
    list_transform(string_split(header, ','), lambda f: regexp_replace(f, '^"+|"+$', '', 'g')) AS fields
  FROM export_files),
platforms AS (
  SELECT file_id, platform,
    CASE WHEN platform = 'Amazon' AND list_contains(fields, 'FNSKU') THEN 'FNSKU'
         WHEN platform = 'Amazon' AND list_contains(fields, 'MSKU') THEN 'MSKU'
         WHEN platform IN ('Flipkart', 'Meesho') AND list_contains(fields, 'SKU') THEN 'SKU'
    END AS sku_column,
    coalesce(list_contains(fields, 'Quantity'), false) AS has_quantity
  FROM header_fields)"""

_NORMALIZED_CTE = _PLATFORM_CTE + f""",
raw_lines AS (
  SELECT * FROM meesho_lines
  UNION ALL BY NAME SELECT * FROM flipkart_lines
  UNION ALL BY NAME SELECT * FROM amazon_lines),
normalized AS (
  SELECT l.file_id, l.row_no, p.platform,
    CASE p.sku_column WHEN 'FNSKU' THEN {_tok('l.fnsku')} WHEN 'MSKU' THEN {_tok('l.msku')}
         ELSE {_tok('l.sku')} END AS sku,
    CASE WHEN NOT p.has_quantity THEN 1
         ELSE TRY_CAST(trunc({_number(_tok('l.quantity'))}) AS BIGINT) END AS quantity,
    CASE p.platform
      WHEN 'Meesho' THEN CAST(try_strptime({_tok('l.order_date')}, '%Y-%m-%d') AS DATE)
      WHEN 'Flipkart' THEN CAST(try_strptime({_tok('l.ordered_on')}, '%d-%b-%y') AS DATE)
      WHEN 'Amazon' THEN CAST(try_strptime(substr({_tok('l.date')}, 1, 10), '%Y-%m-%d') AS DATE)
    END AS sale_date,
    CASE p.platform WHEN 'Meesho' THEN {_tok('l.sub_order_no')}
      WHEN 'Flipkart' THEN {_tok('l.order_id')} ELSE {_tok('l.reference_id')} END AS order_id,
    CASE p.platform WHEN 'Meesho' THEN {_tok('l.reason_for_credit_entry')}
      WHEN 'Flipkart' THEN {_tok('l.order_state')} END AS order_state,
    CASE p.platform WHEN 'Meesho' THEN {_tok('l.customer_state')}
      WHEN 'Flipkart' THEN {_tok('l.state')} END AS customer_state,
    CASE WHEN p.platform = 'Amazon' THEN {_tok('l.event_type')} END AS event_type,
    CASE WHEN p.platform = 'Amazon' THEN {_tok('l.disposition')} END AS disposition,
    CASE WHEN p.platform = 'Amazon' THEN {_tok('l.fulfillment_center')} END AS fulfillment_center
  FROM raw_lines l JOIN platforms p ON l.file_id = p.file_id
  WHERE p.sku_column IS NOT NULL),
valid AS (
  SELECT * FROM normalized WHERE sku IS NOT NULL AND NOT coalesce(quantity <= 0, false)),
shipments AS (
  SELECT * FROM valid
  WHERE platform <> 'Amazon'
     OR coalesce(event_type = 'Shipments' AND disposition = 'SELLABLE', false))"""

def _mapping_ctes(lines: str) -> str:
    """Bundle and code maps, then the mapped rows of the CTE named `lines`, and deltas."""
    return _NORMALIZED_CTE + """,
combo_cells AS (
  SELECT combo, row_no,
    list_filter([sku1, sku2, sku3, sku4, sku5, sku6, sku7, sku8, sku9, sku10, sku11, sku12,
                 sku13, sku14], lambda x: x IS NOT NULL) AS components
  FROM combo_sheet WHERE combo IS NOT NULL),
combo_map AS (
  SELECT combo AS combo_sku, arg_max(components, row_no) AS components, max(row_no) AS row_no
  FROM combo_cells WHERE len(components) > 0 GROUP BY combo),
sku_map AS (
  SELECT sku, arg_min(msku, row_no) AS msku, min(row_no) AS row_no
  FROM sku_sheet WHERE sku IS NOT NULL GROUP BY sku),
combo_rows AS (
  SELECT s.*, CAST(u.pos AS INTEGER) AS component_pos, s.sku AS original_sku,
         u.component AS msku, 'Combo_Component' AS product_type
  FROM {lines} s JOIN combo_map c ON s.sku = c.combo_sku,
       LATERAL (SELECT unnest(c.components) AS component,
                       unnest(range(1, len(c.components) + 1)) AS pos) u),
single_rows AS (
  SELECT s.*, 0 AS component_pos, NULL AS original_sku, m.msku, 'Single' AS product_type
  FROM {lines} s JOIN sku_map m ON s.sku = m.sku
  WHERE s.sku NOT IN (SELECT combo_sku FROM combo_map)),
unknown_rows AS (
  SELECT s.*, 0 AS component_pos, NULL AS original_sku, 'Mapping Not Found' AS msku,
         'Unknown' AS product_type
  FROM {lines} s
  WHERE s.sku NOT IN (SELECT combo_sku FROM combo_map) AND s.sku NOT IN (SELECT sku FROM sku_map)),
mapped AS (
  SELECT * FROM combo_rows UNION ALL SELECT * FROM single_rows UNION ALL SELECT * FROM unknown_rows),
deltas AS (
  SELECT file_id, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity_sold
  FROM mapped
  WHERE product_type IN ('Single', 'Combo_Component') AND msku IS NOT NULL AND msku <> ''
  GROUP BY file_id, msku),
merged AS (
  SELECT msku, CAST(sum(quantity_sold) AS BIGINT) AS quantity_sold FROM deltas GROUP BY msku)""".replace("{lines}", lines)


_MAPPED_CTE = _mapping_ctes("shipments")

_APPLIED_CTE = _MAPPED_CTE + f""",
sheet_stock AS (
  SELECT row_no, msku, coalesce({_number('opening_stock')}, 0.0) AS opening_stock
  FROM inventory_sheet),
first_opening AS (
  SELECT msku, arg_min(opening_stock, row_no) AS first_opening
  FROM sheet_stock WHERE msku IS NOT NULL GROUP BY msku),
applied AS (
  SELECT s.row_no, s.msku, s.opening_stock,
    CAST(coalesce(m.quantity_sold, 0) AS BIGINT) AS quantity_sold,
    CASE WHEN m.msku IS NOT NULL THEN f.first_opening - m.quantity_sold
         ELSE s.opening_stock END AS current_stock
  FROM sheet_stock s LEFT JOIN merged m ON s.msku = m.msku
  LEFT JOIN first_opening f ON s.msku = f.msku)"""

_MAPPED_COLUMNS = (
    "file_id, row_no, platform, sku, quantity, sale_date, order_id, order_state, "
    "customer_state, event_type, disposition, component_pos, original_sku, msku, product_type"
)

DETECTED_PLATFORMS = "WITH " + _PLATFORM_CTE + "\nSELECT * FROM platforms"
_LINE_COLUMNS = (
    "file_id, row_no, platform, sku, quantity, sale_date, order_id, order_state, "
    "customer_state, event_type, disposition"
)
NORMALIZED_ORDER_LINES = "WITH " + _NORMALIZED_CTE + f"\nSELECT {_LINE_COLUMNS} FROM normalized"
VALID_ORDER_LINES = "WITH " + _NORMALIZED_CTE + f"\nSELECT {_LINE_COLUMNS} FROM valid"
SELLABLE_SHIPMENT_LINES = "WITH " + _NORMALIZED_CTE + f"\nSELECT {_LINE_COLUMNS} FROM shipments"
COMBO_COMPONENT_LISTS = (
    "WITH " + _MAPPED_CTE + "\nSELECT combo_sku, components, "
    "CAST(len(components) AS INTEGER) AS component_count, row_no FROM combo_map")
FIRST_MSKU_PER_SKU = "WITH " + _MAPPED_CTE + "\nSELECT * FROM sku_map"
MAPPED_ORDER_ROWS = "WITH " + _MAPPED_CTE + f"\nSELECT {_MAPPED_COLUMNS} FROM mapped"
UNITS_PER_FILE_AND_MSKU = "WITH " + _MAPPED_CTE + "\nSELECT * FROM deltas"
UNITS_PER_MSKU = "WITH " + _MAPPED_CTE + "\nSELECT * FROM merged"
STOCK_AFTER_DEDUCTION = "WITH " + _APPLIED_CTE + "\nSELECT * FROM applied"
SOLD_STOCK_WARNINGS = "WITH " + _APPLIED_CTE + """,
first_new AS (
  SELECT msku, arg_min(current_stock, row_no) AS new_stock
  FROM applied WHERE msku IS NOT NULL GROUP BY msku),
judged AS (
  SELECT m.msku, m.quantity_sold, f.new_stock,
    CASE WHEN f.msku IS NULL THEN 'not_found' WHEN f.new_stock < 0 THEN 'negative'
         WHEN f.new_stock < 5 THEN 'low' END AS warning
  FROM merged m LEFT JOIN first_new f ON m.msku = f.msku)
SELECT * FROM judged WHERE warning IS NOT NULL"""
UNITS_PER_FILE_AND_MSKU_ALL_TYPES = "WITH " + _MAPPED_CTE + """
SELECT file_id, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM mapped WHERE msku IS NOT NULL AND msku <> '' GROUP BY file_id, msku"""
STOCK_BAND_COUNTS = "WITH " + _APPLIED_CTE + """
SELECT * FROM (VALUES
  (1, 'Negative Stock', (SELECT count(*) FROM applied WHERE current_stock < 0)),
  (2, 'Low Stock (1-9)', (SELECT count(*) FROM applied WHERE current_stock BETWEEN 1 AND 9)),
  (3, 'Normal Stock (10-99)', (SELECT count(*) FROM applied WHERE current_stock BETWEEN 10 AND 99)),
  (4, 'High Stock (100+)', (SELECT count(*) FROM applied WHERE current_stock >= 100))
) t(position, label, count)"""

_PRODUCTS_CTE = f"""
sheet AS (
  SELECT * FROM inventory_sheet WHERE msku IS NOT NULL AND msku <> ''),
last_row AS (
  SELECT msku, max(row_no) AS row_no FROM sheet GROUP BY msku),
products AS (
  SELECT s.msku, s.product_name,
    coalesce(TRY_CAST(trunc({_number('s.opening_stock')}) AS BIGINT), 0) AS opening_stock,
    coalesce(TRY_CAST(trunc({_number('s.opening_stock')}) AS BIGINT), 0) AS current_stock,
    coalesce(TRY_CAST(trunc({_number('s.buffer_stock')}) AS BIGINT), 0) AS buffer_stock,
    coalesce({_number('s.unit_cost')}, 0.0) AS unit_cost,
    coalesce({_number('s.selling_price')}, 0.0) AS selling_price,
    CASE WHEN lower(s.product_name) SIMILAR TO '.*(electronic|phone|cable|charger).*' THEN 'Electronics'
         WHEN lower(s.product_name) SIMILAR TO '.*(case|cover|bag).*' THEN 'Accessories'
         WHEN lower(s.product_name) SIMILAR TO '.*(office|desk|pen).*' THEN 'Office'
         ELSE 'General' END AS category
  FROM sheet s JOIN last_row l ON s.msku = l.msku AND s.row_no = l.row_no)"""

PRODUCTS_FROM_SHEET = "WITH " + _PRODUCTS_CTE + "\nSELECT * FROM products"
POSTED_MOVEMENTS = "WITH " + _PRODUCTS_CTE + """,
requests AS (
  SELECT seq, any_value(msku) AS msku, any_value(movement_type) AS movement_type,
         any_value(quantity_change) AS quantity_change, any_value(reference_id) AS reference_id,
         any_value(notes) AS notes, any_value(created_at) AS created_at
  FROM stock_movements GROUP BY seq),
accepted AS (
  SELECT r.*, p.current_stock AS start_stock FROM requests r JOIN products p ON r.msku = p.msku),
balanced AS (
  SELECT *, start_stock + coalesce(sum(quantity_change) OVER (
      PARTITION BY msku ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS stock_before
  FROM accepted)
SELECT seq, msku, movement_type, quantity_change, CAST(stock_before AS BIGINT) AS stock_before,
       CAST(stock_before + quantity_change AS BIGINT) AS stock_after, reference_id, notes,
       CAST(created_at AS DATE) AS movement_date, created_at
FROM balanced"""
INVENTORY_NUMBERS = f"""
SELECT row_no, product_name, msku,
  coalesce({_number('opening_stock')}, 0.0) AS opening_stock,
  coalesce({_number('buffer_stock')}, 0.0) AS buffer_stock,
  coalesce({_number('unit_cost')}, 0.0) AS unit_cost,
  coalesce({_number('selling_price')}, 0.0) AS selling_price
FROM inventory_sheet"""
SKU_PLATFORM_GUESSES = """
SELECT DISTINCT sku,
  CASE WHEN upper(sku) LIKE '%FNSKU%' OR length(sku) = 10 THEN 'Amazon'
       WHEN upper(sku) LIKE '%FSN%' THEN 'Flipkart'
       WHEN upper(sku) LIKE '%MEESHO%' THEN 'Meesho' ELSE 'Unknown' END AS platform
FROM sku_sheet WHERE sku IS NOT NULL"""


_CATEGORY = """CASE WHEN lower({0}) SIMILAR TO '.*(electronic|phone|cable|charger).*' THEN 'Electronics'
         WHEN lower({0}) SIMILAR TO '.*(case|cover|bag).*' THEN 'Accessories'
         WHEN lower({0}) SIMILAR TO '.*(office|desk|pen).*' THEN 'Office'
         ELSE 'General' END"""

_LEDGER_CTE = _MAPPED_CTE + ",\n" + _PRODUCTS_CTE.strip() + """,
sales AS (
  SELECT CAST(file_id AS VARCHAR) AS batch_id, row_no, component_pos, order_id, platform,
    coalesce(original_sku, sku) AS original_sku, msku, quantity,
    coalesce(sale_date, DATE '2025-07-05') AS sale_date, product_type,
    TIMESTAMP '2025-07-05 00:00:00' AS processed_at, customer_state, fulfillment_center,
    event_type, disposition
  FROM mapped WHERE quantity IS NOT NULL),
requests AS (
  SELECT seq, any_value(msku) AS msku, any_value(movement_type) AS movement_type,
         any_value(quantity_change) AS quantity_change, any_value(created_at) AS created_at
  FROM stock_movements GROUP BY seq),
posted AS (
  SELECT p.msku, p.product_name, p.opening_stock,
    CAST(p.current_stock + coalesce(n.net, 0) AS BIGINT) AS current_stock,
    p.buffer_stock, p.unit_cost, p.selling_price, p.category
  FROM products p LEFT JOIN (SELECT msku, sum(quantity_change) AS net FROM requests GROUP BY msku) n
    ON p.msku = n.msku)"""



def _query(cte: str, select: str, more: str = "") -> str:
    """WITH <cte>[, <more>] <select>."""
    return "WITH " + cte + ("," + more if more else "") + "\n" + select


FILE_OUTCOMES = _query(_MAPPED_CTE, """
SELECT p.file_id, p.platform,
  CASE WHEN p.sku_column IS NULL OR r.n IS NULL THEN 'error' ELSE 'success' END AS status,
  CASE WHEN p.sku_column IS NULL THEN 'No SKU column found for platform ' || p.platform
       WHEN r.n IS NULL THEN 'No data processed' END AS message,
  CASE WHEN p.sku_column IS NOT NULL THEN r.n END AS processed_rows,
  CASE WHEN p.sku_column IS NOT NULL AND r.n IS NOT NULL THEN coalesce(c.n, 0) END
    AS inventory_changes,
  CASE WHEN p.sku_column IS NOT NULL AND r.n IS NOT NULL THEN 'processed_' || f.file_name END
    AS output_file
FROM platforms p JOIN names f ON p.file_id = f.file_id
LEFT JOIN file_rows r ON p.file_id = r.file_id LEFT JOIN file_changes c ON p.file_id = c.file_id""",
"""
names AS (SELECT file_id, regexp_extract(file_path, '[^/]*$') AS file_name FROM export_files),
file_rows AS (SELECT file_id, count(*) AS n FROM mapped GROUP BY file_id),
file_changes AS (SELECT file_id, count(*) AS n FROM deltas GROUP BY file_id)""")

BUNDLE_COMPONENT_ROWS = _query(_MAPPED_CTE, """
SELECT file_id, row_no, platform, component_pos, original_sku, msku, quantity, product_type
FROM mapped WHERE product_type = 'Combo_Component'""")

BUNDLE_FLAGS = _query(_NORMALIZED_CTE, """
SELECT DISTINCT n.sku, n.sku IN (SELECT combo FROM combo_sheet
                                 WHERE combo IS NOT NULL AND combo <> '') AS is_combo
FROM normalized n WHERE n.sku IS NOT NULL""")

DAILY_UNITS = _query(_MAPPED_CTE, """
SELECT file_id, sale_date, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM mapped WHERE sale_date IS NOT NULL AND msku IS NOT NULL AND msku <> ''
GROUP BY file_id, sale_date, msku""")

ORDER_STATUS_UNITS = _query(_MAPPED_CTE, """
SELECT file_id, order_state, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM mapped WHERE platform = 'Flipkart' AND order_state IS NOT NULL
  AND msku IS NOT NULL AND msku <> ''
GROUP BY file_id, order_state, msku""")

BUYER_STATE_UNITS = _query(_MAPPED_CTE, """
SELECT file_id, customer_state, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM mapped WHERE platform = 'Meesho' AND customer_state IS NOT NULL
  AND msku IS NOT NULL AND msku <> ''
GROUP BY file_id, customer_state, msku""")

BUNDLE_UNITS = _query(_MAPPED_CTE, """
SELECT file_id, original_sku, msku, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity
FROM mapped WHERE product_type = 'Combo_Component' GROUP BY file_id, original_sku, msku""")

UNITS_BY_DATE_AND_PLATFORM = _query(_MAPPED_CTE, """
SELECT sale_date,
  CAST(coalesce(sum(quantity) FILTER (WHERE platform = 'Amazon'), 0) AS BIGINT) AS Amazon,
  CAST(coalesce(sum(quantity) FILTER (WHERE platform = 'Flipkart'), 0) AS BIGINT) AS Flipkart,
  CAST(coalesce(sum(quantity) FILTER (WHERE platform = 'Meesho'), 0) AS BIGINT) AS Meesho
FROM mapped WHERE product_type IN ('Single', 'Combo_Component') AND sale_date IS NOT NULL
GROUP BY sale_date""")

PLATFORM_UNIT_SHARES = _query(_MAPPED_CTE, """
SELECT platform, units,
  CASE WHEN sum(units) OVER () <> 0 THEN units * 100.0 / sum(units) OVER () END AS share_pct
FROM per_platform""", """
per_platform AS (
  SELECT platform, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units FROM mapped
  WHERE product_type IN ('Single', 'Combo_Component') GROUP BY platform)""")

SALES_RECORDS = _query(_LEDGER_CTE, "SELECT * FROM sales")

PLATFORM_SALES_30_DAYS = _query(_LEDGER_CTE, """
SELECT platform, count(*) AS order_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_quantity
FROM sales WHERE sale_date >= DATE '2025-07-05' - INTERVAL 30 DAY GROUP BY platform""")

TOP_SELLING_30_DAYS = _query(_LEDGER_CTE, """
SELECT p.product_name, s.msku, CAST(sum(s.quantity) AS BIGINT) AS total_sold
FROM sales s JOIN products p ON s.msku = p.msku
WHERE s.sale_date >= DATE '2025-07-05' - INTERVAL 30 DAY
GROUP BY p.product_name, s.msku ORDER BY total_sold DESC, s.msku LIMIT 10""")

CATEGORY_SALES = _query(_LEDGER_CTE, """
SELECT p.category, count(*) AS order_count, CAST(coalesce(sum(s.quantity), 0) AS BIGINT) AS total_quantity
FROM sales s JOIN products p ON s.msku = p.msku GROUP BY p.category""")

REVENUE_PER_PRODUCT = _query(_LEDGER_CTE, """
SELECT s.msku, CAST(sum(s.quantity) AS BIGINT) AS total_sold, p.selling_price AS unit_price,
  sum(s.quantity) * p.selling_price AS revenue
FROM sales s JOIN products p ON s.msku = p.msku GROUP BY s.msku, p.selling_price""")

BATCH_LOGS = _query(_MAPPED_CTE, """
SELECT CAST(m.file_id AS VARCHAR) AS batch_id, regexp_extract(e.file_path, '[^/]*$') AS file_name,
  p.platform, count(*) AS total_records, count(m.quantity) AS successful_records,
  count(*) - count(m.quantity) AS failed_records,
  CASE WHEN count(*) = count(m.quantity) THEN 'Success'
       WHEN count(m.quantity) > 0 THEN 'Partial' ELSE 'Failed' END AS status,
  CAST(0.0 AS DOUBLE) AS processing_time
FROM mapped m JOIN export_files e ON m.file_id = e.file_id JOIN platforms p ON m.file_id = p.file_id
GROUP BY m.file_id, e.file_path, p.platform""")

DASHBOARD_COUNTS = _query(_APPLIED_CTE, """
SELECT (SELECT count(*) FROM inventory_sheet) AS total_products,
  (SELECT count(*) FROM combo_map) AS total_combos,
  (SELECT count(*) FROM sku_sheet) AS total_mappings,
  (SELECT count(*) FROM applied WHERE current_stock < 10) AS low_stock_count,
  (SELECT count(*) FROM applied WHERE current_stock < 0) AS negative_stock_count""")

INVENTORY_COUNTS = _query(_APPLIED_CTE, """
SELECT count(*) AS total_items, count(*) FILTER (WHERE current_stock < 0) AS negative_count,
  count(*) FILTER (WHERE current_stock = 0) AS out_of_stock_count,
  count(*) FILTER (WHERE current_stock > 0 AND current_stock < 10) AS low_stock_count
FROM applied""")

INVENTORY_BADGES = _query(_APPLIED_CTE, """
SELECT row_no, msku, current_stock,
  CASE WHEN current_stock < 0 THEN 'Negative Stock' WHEN current_stock = 0 THEN 'Out of Stock'
       WHEN current_stock < 10 THEN 'Low Stock' ELSE 'In Stock' END AS badge
FROM applied""")

UNDER_TEN_REPORT = _query(_APPLIED_CTE, """
SELECT a.row_no, a.msku, i.product_name, a.current_stock,
  CASE WHEN a.current_stock <= 0 THEN 'Out of Stock' ELSE 'Low Stock' END AS status
FROM applied a JOIN inventory_sheet i ON a.row_no = i.row_no WHERE a.current_stock < 10""")

CLEAN_PRODUCT_LIST = f"""
WITH rows AS (
  SELECT row_no,
    regexp_replace(msku, '^\\s+|\\s+$', '', 'g') AS msku,
    regexp_replace(product_name, '^\\s+|\\s+$', '', 'g') AS product_name,
    CASE WHEN opening_stock IS NULL THEN 0
         ELSE TRY_CAST(trunc({_number('opening_stock')}) AS BIGINT) END AS opening_stock,
    CASE WHEN buffer_stock IS NULL THEN 5
         ELSE TRY_CAST(trunc({_number('buffer_stock')}) AS BIGINT) END AS buffer_stock
  FROM inventory_sheet),
kept AS (
  SELECT * FROM rows WHERE msku IS NOT NULL AND product_name IS NOT NULL AND product_name <> ''
    AND opening_stock IS NOT NULL AND buffer_stock IS NOT NULL),
last_row AS (SELECT msku, max(row_no) AS row_no FROM kept GROUP BY msku)
SELECT k.msku, k.product_name, k.opening_stock, k.buffer_stock,
  {_CATEGORY.format('k.product_name')} AS category, k.row_no
FROM kept k JOIN last_row l ON k.msku = l.msku AND k.row_no = l.row_no"""

PRODUCT_SCHEMA_ROWS = f"""
SELECT row_no, msku, product_name,
  coalesce(TRY_CAST(trunc({_number('opening_stock')}) AS BIGINT), 0) AS opening_stock,
  coalesce(TRY_CAST(trunc({_number('opening_stock')}) AS BIGINT), 0) AS current_stock,
  coalesce(TRY_CAST(trunc({_number('buffer_stock')}) AS BIGINT), 0) AS buffer_stock,
  {_number('unit_cost')} AS unit_cost, {_number('selling_price')} AS selling_price,
  'General' AS category
FROM inventory_sheet WHERE msku IS NOT NULL"""

DISTINCT_CODE_PAIRS = """
SELECT sku, msku, min(row_no) AS row_no,
  CASE WHEN upper(sku) LIKE '%FNSKU%' OR length(sku) = 10 THEN 'Amazon'
       WHEN upper(sku) LIKE '%FSN%' THEN 'Flipkart'
       WHEN upper(sku) LIKE '%MEESHO%' THEN 'Meesho' ELSE 'Unknown' END AS platform
FROM sku_sheet WHERE sku IS NOT NULL AND sku <> '' AND msku IS NOT NULL AND msku <> ''
GROUP BY sku, msku"""

BUNDLE_NAMES = """
SELECT DISTINCT combo AS combo_sku, 'Combo - ' || combo AS combo_name
FROM combo_sheet WHERE combo IS NOT NULL AND combo <> ''"""

RESOLVED_BUNDLE_COMPONENTS = """
WITH pairs AS (
  SELECT sku, msku, min(row_no) AS row_no FROM sku_sheet
  WHERE sku IS NOT NULL AND sku <> '' AND msku IS NOT NULL AND msku <> '' GROUP BY sku, msku),
first_pair AS (SELECT sku, arg_min(msku, row_no) AS msku FROM pairs GROUP BY sku),
cells AS (
  SELECT combo AS combo_sku, unnest([sku1, sku2, sku3, sku4, sku5, sku6, sku7, sku8, sku9,
                                     sku10, sku11, sku12, sku13, sku14]) AS sku
  FROM combo_sheet WHERE combo IS NOT NULL AND combo <> '')
SELECT DISTINCT c.combo_sku, f.msku, CAST(1 AS BIGINT) AS quantity
FROM cells c JOIN first_pair f ON c.sku = f.sku"""

MOVEMENT_TOTALS_7_DAYS = _query(_PRODUCTS_CTE.strip(), """
SELECT r.msku, p.product_name, r.movement_type, CAST(sum(r.quantity_change) AS BIGINT) AS total_movement,
  count(*) AS movement_count
FROM requests r JOIN products p ON r.msku = p.msku
WHERE CAST(r.created_at AS DATE) >= DATE '2025-07-05' - INTERVAL 7 DAY
GROUP BY r.msku, p.product_name, r.movement_type""", """
requests AS (
  SELECT seq, any_value(msku) AS msku, any_value(movement_type) AS movement_type,
         any_value(quantity_change) AS quantity_change, any_value(created_at) AS created_at
  FROM stock_movements GROUP BY seq)""")

PRODUCTS_BELOW_TEN = _query(_LEDGER_CTE, "SELECT msku, product_name, current_stock FROM posted WHERE current_stock < 10")
PRODUCTS_BELOW_ZERO = _query(_LEDGER_CTE, "SELECT product_name, msku, current_stock, opening_stock FROM posted WHERE current_stock < 0")
PRODUCTS_BELOW_BUFFER = _query(_LEDGER_CTE, """
SELECT product_name, msku, current_stock, buffer_stock, current_stock - buffer_stock AS stock_difference
FROM posted WHERE current_stock < buffer_stock""")
MOST_STOCKED_PRODUCTS = _query(_LEDGER_CTE, """
SELECT product_name, msku, current_stock, selling_price, category FROM posted
ORDER BY current_stock DESC, msku LIMIT 10""")
PRODUCT_STOCK_TIERS = _query(_LEDGER_CTE, """
SELECT msku, current_stock, CASE WHEN current_stock < 50 THEN 'Low'
  WHEN current_stock < 100 THEN 'Medium' ELSE 'High' END AS stock_tier FROM posted""")
PRODUCT_STOCK_STATUS = _query(_LEDGER_CTE, """
SELECT msku, current_stock, buffer_stock, CASE WHEN current_stock < buffer_stock THEN 'Critical'
  WHEN current_stock < 2 * buffer_stock THEN 'Low' ELSE 'Normal' END AS stock_status FROM posted""")
PRODUCT_STOCK_CHANGE = _query(_LEDGER_CTE, """
SELECT msku, opening_stock, current_stock, current_stock - opening_stock AS stock_change,
  CASE WHEN opening_stock <> 0 THEN
    round_even((current_stock - opening_stock) / opening_stock * 100 * 100, 0) / 100 END
    AS stock_change_pct
FROM posted""")
PRODUCT_MARGINS = _query(_PRODUCTS_CTE.strip(), """
SELECT msku, unit_cost, selling_price, CASE WHEN selling_price <> 0 THEN
  round_even((selling_price - unit_cost) / selling_price * 100 * 100, 0) / 100 END AS profit_margin
FROM products""")
OVERVIEW_NUMBERS = _query(_LEDGER_CTE, """
SELECT (SELECT count(*) FROM posted) AS products, (SELECT count(*) FROM sales) AS sales,
  (SELECT count(DISTINCT platform) FROM sales) AS platforms,
  (SELECT count(*) FROM posted WHERE current_stock < 50) AS low_stock""")
INVENTORY_CATEGORIES = f"""
SELECT row_no, product_name, {_CATEGORY.format('product_name')} AS category FROM inventory_sheet"""
FILENAME_HINTS = """
SELECT file_id, regexp_extract(file_path, '[^/]*$') AS file_name,
  CASE WHEN lower(regexp_extract(file_path, '[^/]*$')) SIMILAR TO '.*(amazon|fnsku).*' THEN 'Amazon'
       WHEN lower(regexp_extract(file_path, '[^/]*$')) SIMILAR TO '.*(flipkart|fk).*' THEN 'Flipkart'
       WHEN lower(regexp_extract(file_path, '[^/]*$')) LIKE '%meesho%' THEN 'Meesho'
       ELSE 'Unknown' END AS platform_hint
FROM export_files"""
SCANNED_ORDER_FILES = """
SELECT file_id, file_path, regexp_extract(file_path, '[^/]*$') AS file_name, shop
FROM export_files
WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.csv'
  AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), 'Mapped_')
  AND NOT ends_with(regexp_extract(file_path, '[^/]*$'), '_Mapped_Enhanced.csv')"""



_POSTED_MOVEMENTS_SELECT = """
SELECT seq, msku, movement_type, quantity_change, CAST(stock_before AS BIGINT) AS stock_before,
       CAST(stock_before + quantity_change AS BIGINT) AS stock_after, reference_id, notes,
       CAST(created_at AS DATE) AS movement_date, created_at
FROM balanced"""
_BALANCED_CTES = """
full_requests AS (
  SELECT seq, any_value(msku) AS msku, any_value(movement_type) AS movement_type,
         any_value(quantity_change) AS quantity_change, any_value(reference_id) AS reference_id,
         any_value(notes) AS notes, any_value(created_at) AS created_at
  FROM stock_movements GROUP BY seq),
balanced AS (
  SELECT r.*, p.current_stock + coalesce(sum(r.quantity_change) OVER (
      PARTITION BY r.msku ORDER BY r.seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
      AS stock_before
  FROM full_requests r JOIN products p ON r.msku = p.msku)"""

BUNDLE_CATALOG_FIRST_50 = _query(_MAPPED_CTE, """
SELECT CAST(row_number() OVER (ORDER BY f.first_row_no, c.combo_sku) AS INTEGER) AS position,
  c.combo_sku, c.components, CAST(len(c.components) AS INTEGER) AS component_count,
  (SELECT count(*) FROM combo_map) AS total_combos
FROM combo_map c JOIN first_rows f ON c.combo_sku = f.combo_sku
ORDER BY f.first_row_no, c.combo_sku LIMIT 50""", """
first_rows AS (SELECT combo AS combo_sku, min(row_no) AS first_row_no FROM combo_cells
               WHERE len(components) > 0 GROUP BY combo)""")

INVENTORY_FIRST_PAGE = _query(_APPLIED_CTE, """
SELECT a.row_no, a.msku, i.product_name, a.opening_stock, a.current_stock,
  (SELECT count(*) FROM applied) AS total_count
FROM applied a JOIN inventory_sheet i ON a.row_no = i.row_no ORDER BY a.row_no LIMIT 50""")

INVENTORY_ROWS_ALL = _query(_APPLIED_CTE, """
SELECT a.row_no, a.msku, i.product_name, a.current_stock
FROM applied a JOIN inventory_sheet i ON a.row_no = i.row_no""")

PRODUCTS_BY_NAME = _query(_LEDGER_CTE, """
SELECT msku, product_name, opening_stock, current_stock, buffer_stock, unit_cost, selling_price,
  category FROM posted""")

PRODUCTS_MATCHING_COVER = _query(_LEDGER_CTE, """
SELECT msku, product_name, current_stock FROM posted
WHERE product_name ILIKE '%cover%' OR msku ILIKE '%cover%' ORDER BY msku LIMIT 100""")

PRODUCTS_NAMED_BY_REQUESTS = _query(_LEDGER_CTE, """
SELECT msku, product_name, opening_stock, current_stock, buffer_stock, unit_cost, selling_price,
  category FROM posted WHERE msku IN (SELECT msku FROM stock_movements WHERE msku IS NOT NULL)""")

LATEST_MOVEMENTS = _query(_PRODUCTS_CTE.strip(), _POSTED_MOVEMENTS_SELECT
                          + "\nORDER BY created_at DESC, seq DESC LIMIT 100", _BALANCED_CTES)

LATEST_SALES = _query(_LEDGER_CTE, """
SELECT * FROM sales
ORDER BY processed_at DESC, batch_id DESC, row_no DESC, component_pos DESC LIMIT 100""")

LATEST_BATCH_LOGS = _query(_MAPPED_CTE, """
SELECT CAST(m.file_id AS VARCHAR) AS batch_id, regexp_extract(e.file_path, '[^/]*$') AS file_name,
  p.platform, count(*) AS total_records, count(m.quantity) AS successful_records,
  count(*) - count(m.quantity) AS failed_records,
  CASE WHEN count(*) = count(m.quantity) THEN 'Success'
       WHEN count(m.quantity) > 0 THEN 'Partial' ELSE 'Failed' END AS status,
  CAST(0.0 AS DOUBLE) AS processing_time, e.uploaded_at
FROM mapped m JOIN export_files e ON m.file_id = e.file_id JOIN platforms p ON m.file_id = p.file_id
GROUP BY m.file_id, e.file_path, p.platform, e.uploaded_at
ORDER BY e.uploaded_at DESC, m.file_id DESC LIMIT 50""")

SALES_LAST_7_DAYS = _query(_LEDGER_CTE, """
SELECT * FROM sales WHERE sale_date >= DATE '2025-07-05' - INTERVAL 7 DAY""")

_COMBO_RESOLVED = """
combo_resolved AS (
  SELECT DISTINCT c.combo AS combo_sku, f.msku
  FROM (SELECT combo, unnest([sku1, sku2, sku3, sku4, sku5, sku6, sku7, sku8, sku9, sku10,
                              sku11, sku12, sku13, sku14]) AS sku
        FROM combo_sheet WHERE combo IS NOT NULL AND combo <> '') c
  JOIN (SELECT sku, arg_min(msku, row_no) AS msku FROM (
          SELECT sku, msku, min(row_no) AS row_no FROM sku_sheet
          WHERE sku IS NOT NULL AND sku <> '' AND msku IS NOT NULL AND msku <> ''
          GROUP BY sku, msku) GROUP BY sku) f ON c.sku = f.sku)"""

_SALE_MOVES = """
per_batch AS (
  SELECT s.batch_id, s.msku FROM sales s JOIN products p ON s.msku = p.msku
  GROUP BY s.batch_id, s.msku),
logs AS (SELECT DISTINCT file_id FROM mapped),""" + _COMBO_RESOLVED

LEDGER_TABLE_COUNTS = _query(_LEDGER_CTE, """
SELECT * FROM (VALUES
  ('products', (SELECT count(*) FROM products), NULL, NULL),
  ('sku_mappings', (SELECT count(*) FROM (SELECT DISTINCT sku, msku FROM sku_sheet
      WHERE sku IS NOT NULL AND sku <> '' AND msku IS NOT NULL AND msku <> '')), NULL, NULL),
  ('combo_products', (SELECT count(DISTINCT combo) FROM combo_sheet
      WHERE combo IS NOT NULL AND combo <> ''), NULL, NULL),
  ('combo_components', (SELECT count(*) FROM combo_resolved), NULL, NULL),
  ('sales_records', (SELECT count(*) FROM sales), (SELECT min(sale_date) FROM sales),
      (SELECT max(sale_date) FROM sales)),
  ('inventory_movements', (SELECT count(*) FROM requests r JOIN products p ON r.msku = p.msku)
      + (SELECT count(*) FROM per_batch), NULL, NULL),
  ('processing_logs', (SELECT count(*) FROM logs), NULL, NULL)
) t(table_name, row_count, first_sale_date, last_sale_date)""", _SALE_MOVES)

PRODUCTS_WITH_DERIVED_FIELDS = _query(_LEDGER_CTE, """
SELECT msku, product_name, opening_stock, current_stock, buffer_stock, unit_cost, selling_price,
  category,
  CASE WHEN current_stock < buffer_stock THEN 'Critical'
       WHEN current_stock < 2 * buffer_stock THEN 'Low' ELSE 'Normal' END AS stock_status,
  CASE WHEN selling_price <> 0 THEN
    round_even((selling_price - unit_cost) / selling_price * 100 * 100, 0) / 100 END AS profit_margin,
  current_stock - opening_stock AS stock_change,
  CASE WHEN opening_stock <> 0 THEN
    round_even((current_stock - opening_stock) / opening_stock * 100 * 100, 0) / 100 END
    AS stock_change_pct
FROM posted""")

WEEK_INSIGHTS = _query(_LEDGER_CTE, """
SELECT * FROM (
  SELECT 1 AS position, 'success' AS type, 'Top Performer' AS title,
    product_name || ' is your best seller with ' || total_sold || ' units sold this week' AS message
  FROM (SELECT p.product_name, s.msku, sum(s.quantity) AS total_sold
        FROM sales s JOIN products p ON s.msku = p.msku
        WHERE s.sale_date >= DATE '2025-07-05' - INTERVAL 7 DAY
        GROUP BY p.product_name, s.msku ORDER BY total_sold DESC, s.msku LIMIT 1)
  UNION ALL
  SELECT 2, 'warning', 'Stock Alert', n || ' products have critically low stock levels'
  FROM (SELECT count(*) AS n FROM posted WHERE current_stock - buffer_stock < -5) WHERE n > 0
  UNION ALL
  SELECT 3, 'info', 'Platform Performance',
    platform || ' is your top platform with ' || total_quantity || ' units sold'
  FROM (SELECT platform, sum(quantity) AS total_quantity FROM sales
        WHERE sale_date >= DATE '2025-07-05' - INTERVAL 7 DAY
        GROUP BY platform ORDER BY total_quantity DESC, platform LIMIT 1))""")

SEEN_BUNDLE_COMPONENTS = _query(_NORMALIZED_CTE, """
SELECT DISTINCT n.sku, r.msku, CAST(1 AS BIGINT) AS quantity
FROM normalized n JOIN combo_resolved r ON n.sku = r.combo_sku""", _COMBO_RESOLVED)

STANDARD_INVENTORY_COLUMNS = f"""
SELECT row_no, msku, product_name, coalesce({_number('opening_stock')}, 0.0) AS stock
FROM inventory_sheet"""

WEEKLY_SHOP_UNITS = _query(_MAPPED_CTE, """
SELECT e.shop, CAST(date_trunc('week', m.sale_date) AS DATE) AS week_start, m.msku,
  CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS quantity
FROM mapped m JOIN export_files e ON m.file_id = e.file_id
WHERE m.product_type IN ('Single', 'Combo_Component') AND m.sale_date IS NOT NULL
  AND m.msku IS NOT NULL AND m.msku <> ''
GROUP BY e.shop, date_trunc('week', m.sale_date), m.msku""")

PRODUCTS_BY_STOCK_TIER = _query(_LEDGER_CTE, """
SELECT product_name, msku, current_stock,
  CASE WHEN current_stock < 50 THEN 'Low' WHEN current_stock < 100 THEN 'Medium' ELSE 'High' END
    AS stock_status
FROM posted""")

QUESTION_INTENTS = """
SELECT question_id,
  CASE WHEN question IS NULL THEN 'unresolved'
       WHEN q SIMILAR TO '.*(top|best|highest|most).*' THEN
         CASE WHEN q SIMILAR TO '.*(selling|sold|sales).*' THEN 'top_selling' ELSE 'unresolved' END
       WHEN q SIMILAR TO '.*(low stock|stock level|inventory).*' THEN 'below_buffer'
       WHEN q SIMILAR TO '.*(platform|amazon|flipkart|meesho).*' THEN 'platform_sales'
       WHEN q SIMILAR TO '.*(negative|shortage).*' THEN 'negative_stock'
       WHEN q SIMILAR TO '.*(movement|flow).*' THEN 'movement_summary'
       ELSE 'table_stats' END AS intent,
  CASE WHEN question IS NULL THEN NULL
       WHEN q SIMILAR TO '.*(top|best|highest|most).*' THEN
         CASE WHEN q SIMILAR TO '.*(selling|sold|sales).*' THEN 'bar' END
       WHEN q SIMILAR TO '.*(low stock|stock level|inventory).*' THEN 'table'
       WHEN q SIMILAR TO '.*(platform|amazon|flipkart|meesho).*' THEN 'pie'
       WHEN q SIMILAR TO '.*(negative|shortage).*' THEN 'table'
       WHEN q SIMILAR TO '.*(movement|flow).*' THEN 'stacked_bar'
       ELSE 'metric' END AS chart_type,
  CASE WHEN question IS NULL THEN NULL
       WHEN q SIMILAR TO '.*(top|best|highest|most).*' THEN
         CASE WHEN q SIMILAR TO '.*(selling|sold|sales).*'
              THEN 'Top Selling Products (Last 30 Days)' END
       WHEN q SIMILAR TO '.*(low stock|stock level|inventory).*' THEN 'Low Stock Products'
       WHEN q SIMILAR TO '.*(platform|amazon|flipkart|meesho).*'
         THEN 'Sales by Platform (Last 30 Days)'
       WHEN q SIMILAR TO '.*(negative|shortage).*' THEN 'Products with Negative Stock'
       WHEN q SIMILAR TO '.*(movement|flow).*' THEN 'Inventory Movements (Last 7 Days)'
       ELSE 'Total Products' END AS title
FROM (SELECT question_id, question, lower(question) AS q FROM questions)"""

STOCK_SNAPSHOT = _query(_APPLIED_CTE, """
SELECT k.msku, o.opening_stock, CAST(coalesce(m.quantity_sold, 0) AS BIGINT) AS quantity_sold,
  o.opening_stock - coalesce(m.quantity_sold, 0) AS current_stock, w.warning
FROM (SELECT msku FROM merged UNION SELECT msku FROM inventory_sheet) k
LEFT JOIN (SELECT msku, arg_min(opening_stock, row_no) AS opening_stock FROM applied
           WHERE msku IS NOT NULL GROUP BY msku) o ON k.msku = o.msku
LEFT JOIN merged m ON k.msku = m.msku
LEFT JOIN warned w ON k.msku = w.msku
WHERE k.msku IS NOT NULL AND k.msku <> ''""", """
first_new AS (
  SELECT msku, arg_min(current_stock, row_no) AS new_stock
  FROM applied WHERE msku IS NOT NULL GROUP BY msku),
warned AS (
  SELECT m.msku, CASE WHEN f.msku IS NULL THEN 'not_found' WHEN f.new_stock < 0 THEN 'negative'
                      WHEN f.new_stock < 5 THEN 'low' END AS warning
  FROM merged m LEFT JOIN first_new f ON m.msku = f.msku)""")

_SCANNED = """
scanned AS (
  SELECT file_id, regexp_extract(file_path, '[^/]*$') AS file_name FROM export_files
  WHERE regexp_extract(file_path, '[^/]*$') LIKE '%.csv'
    AND NOT starts_with(regexp_extract(file_path, '[^/]*$'), 'Mapped_')
    AND NOT ends_with(regexp_extract(file_path, '[^/]*$'), '_Mapped_Enhanced.csv'))"""

DESKTOP_UNITS = _query(_mapping_ctes("valid"), """
SELECT m.file_id, s.file_name, m.msku, CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS quantity
FROM mapped m JOIN scanned s ON m.file_id = s.file_id
WHERE m.msku IS NOT NULL AND m.msku <> ''
GROUP BY m.file_id, s.file_name, m.msku""", _SCANNED)

DESKTOP_UPDATE_LOG_ROWS = _query(_mapping_ctes("valid"), """
SELECT TIMESTAMP '2025-07-05 00:00:00' AS logged_at, s.file_name AS source_file, m.msku,
  CAST(coalesce(sum(m.quantity), 0) AS BIGINT) AS quantity_sold
FROM mapped m JOIN scanned s ON m.file_id = s.file_id
WHERE m.product_type IN ('Single', 'Combo_Component') AND m.msku IS NOT NULL AND m.msku <> ''
GROUP BY m.file_id, s.file_name, m.msku""", _SCANNED)

SALE_MOVEMENT_CHAIN = _query(_LEDGER_CTE, """
SELECT batch_id, msku, quantity_change, CAST(stock_before AS BIGINT) AS stock_before,
  CAST(stock_before + quantity_change AS BIGINT) AS stock_after, batch_id AS reference_id,
  'Sales from ' || file_name AS notes
FROM (
  SELECT b.batch_id, b.msku, b.quantity_change, e.file_name,
    b.start_stock + coalesce(sum(b.quantity_change) OVER (
      PARTITION BY b.msku ORDER BY e.uploaded_at, e.file_id
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS stock_before
  FROM (SELECT s.batch_id, s.msku, CAST(-sum(s.quantity) AS BIGINT) AS quantity_change,
               any_value(p.current_stock) AS start_stock
        FROM sales s JOIN products p ON s.msku = p.msku GROUP BY s.batch_id, s.msku) b
  JOIN (SELECT CAST(file_id AS VARCHAR) AS batch_id, file_id, uploaded_at,
               regexp_extract(file_path, '[^/]*$') AS file_name FROM export_files) e
    ON b.batch_id = e.batch_id)""")

MAPPED_FILE_SUMMARY = _query(_MAPPED_CTE, """
SELECT m.file_id, 'processed_' || regexp_extract(e.file_path, '[^/]*$') AS output_file,
  count(*) AS row_count, bool_or(m.product_type = 'Combo_Component') AS has_original_sku,
  CAST(len(string_split(e.header, ',')) + 3
       + CASE WHEN bool_or(m.product_type = 'Combo_Component') THEN 1 ELSE 0 END AS INTEGER)
    AS columns_written
FROM mapped m JOIN export_files e ON m.file_id = e.file_id
GROUP BY m.file_id, e.file_path, e.header""")

BUNDLE_REPORT_TEXT = _query(_MAPPED_CTE, """
SELECT combo_sku, array_to_string(components, '; ') AS components,
  CAST(len(components) AS VARCHAR) AS component_count
FROM combo_map""")

MASTER_TABLE_SIZES = _query(_PRODUCTS_CTE.strip(), """
SELECT * FROM (VALUES
  ('products', (SELECT count(*) FROM products)),
  ('sku_mappings', (SELECT count(*) FROM (SELECT DISTINCT sku, msku FROM sku_sheet
      WHERE sku IS NOT NULL AND sku <> '' AND msku IS NOT NULL AND msku <> ''))),
  ('combo_products', (SELECT count(DISTINCT combo) FROM combo_sheet
      WHERE combo IS NOT NULL AND combo <> '')),
  ('combo_components', (SELECT count(*) FROM combo_resolved))
) t(table_name, row_count)""", _COMBO_RESOLVED)

_LINE_TEXT = ", ".join(ORDER_TEXT_COLUMNS)

REPEATED_UPLOADS = f"""
WITH lines AS (
  SELECT * FROM meesho_lines
  UNION ALL BY NAME SELECT * FROM flipkart_lines
  UNION ALL BY NAME SELECT * FROM amazon_lines),
files AS (
  SELECT file_id, count(*) AS line_count,
    list_sort(list(to_json(struct_pack({_LINE_TEXT})))) AS content
  FROM lines GROUP BY file_id),
placed AS (
  SELECT f.*, e.file_path, e.uploaded_at FROM files f JOIN export_files e ON f.file_id = e.file_id),
firsts AS (
  SELECT content, arg_min(file_id, (uploaded_at, file_id)) AS original_file_id,
         count(*) AS copies
  FROM placed GROUP BY content)
SELECT p.file_id, p.file_path, p.uploaded_at, p.line_count, f.original_file_id, f.copies
FROM placed p JOIN firsts f ON p.content = f.content
WHERE p.file_id <> f.original_file_id"""

REFERENCE_SQL = {
    "detect_platform": DETECTED_PLATFORMS,
    "normalize_order_lines": NORMALIZED_ORDER_LINES,
    "filter_valid_lines": VALID_ORDER_LINES,
    "filter_amazon_shipments": SELLABLE_SHIPMENT_LINES,
    "build_combo_map": COMBO_COMPONENT_LISTS,
    "map_sku_to_msku": FIRST_MSKU_PER_SKU,
    "map_orders": MAPPED_ORDER_ROWS,
    "inventory_deltas": UNITS_PER_FILE_AND_MSKU,
    "merge_deltas": UNITS_PER_MSKU,
    "apply_stock_deltas": STOCK_AFTER_DEDUCTION,
    "stock_warnings": SOLD_STOCK_WARNINGS,
    "sales_by_msku": UNITS_PER_FILE_AND_MSKU_ALL_TYPES,
    "stock_distribution": STOCK_BAND_COUNTS,
    "upsert_products": PRODUCTS_FROM_SHEET,
    "coerce_numeric": INVENTORY_NUMBERS,
    "platform_from_sku": SKU_PLATFORM_GUESSES,
    "file_results": FILE_OUTCOMES,
    "expand_combos": BUNDLE_COMPONENT_ROWS,
    "flag_combos": BUNDLE_FLAGS,
    "daily_sales_by_msku": DAILY_UNITS,
    "order_state_sales_by_msku": ORDER_STATUS_UNITS,
    "customer_state_sales_by_msku": BUYER_STATE_UNITS,
    "combo_sales": BUNDLE_UNITS,
    "pivot_sum": UNITS_BY_DATE_AND_PLATFORM,
    "series_shares": PLATFORM_UNIT_SHARES,
    "platform_sales": PLATFORM_SALES_30_DAYS,
    "top_selling": TOP_SELLING_30_DAYS,
    "category_performance": CATEGORY_SALES,
    "revenue": REVENUE_PER_PRODUCT,
    "dashboard_kpis": DASHBOARD_COUNTS,
    "inventory_summary": INVENTORY_COUNTS,
    "stock_badge": INVENTORY_BADGES,
    "low_stock_report": UNDER_TEN_REPORT,
    "clean_products": CLEAN_PRODUCT_LIST,
    "conform_table": PRODUCT_SCHEMA_ROWS,
    "merge_sku_mappings": DISTINCT_CODE_PAIRS,
    "merge_combos": BUNDLE_NAMES,
    "resolve_combo_components": RESOLVED_BUNDLE_COMPONENTS,
    "low_stock": PRODUCTS_BELOW_TEN,
    "negative_stock": PRODUCTS_BELOW_ZERO,
    "below_buffer": PRODUCTS_BELOW_BUFFER,
    "top_stocked": MOST_STOCKED_PRODUCTS,
    "stock_tier": PRODUCT_STOCK_TIERS,
    "stock_status": PRODUCT_STOCK_STATUS,
    "stock_change": PRODUCT_STOCK_CHANGE,
    "profit_margin": PRODUCT_MARGINS,
    "product_category": INVENTORY_CATEGORIES,
    "platform_from_filename": FILENAME_HINTS,
    "scan_order_folder": SCANNED_ORDER_FILES,
    "combo_catalog": BUNDLE_CATALOG_FIRST_50,
    "inventory_page": INVENTORY_FIRST_PAGE,
    "filter_inventory": INVENTORY_ROWS_ALL,
    "list_products": PRODUCTS_BY_NAME,
    "search_products": PRODUCTS_MATCHING_COVER,
    "lookup_products": PRODUCTS_NAMED_BY_REQUESTS,
    "add_calculated_fields": PRODUCTS_WITH_DERIVED_FIELDS,
    "insights": WEEK_INSIGHTS,
    "combo_components": SEEN_BUNDLE_COMPONENTS,
    "standardize_inventory": STANDARD_INVENTORY_COLUMNS,
    "weekly_sales_by_shop": WEEKLY_SHOP_UNITS,
    "inventory_status": PRODUCTS_BY_STOCK_TIER,
    "tag_question_intent": QUESTION_INTENTS,
    "export_report_csv": BUNDLE_REPORT_TEXT,
    "load_master_data": MASTER_TABLE_SIZES,
    "duplicate_uploads": REPEATED_UPLOADS,
}
