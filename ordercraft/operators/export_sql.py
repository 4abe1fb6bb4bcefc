"""Reference SQL (DuckDB dialect) for the export jobs in ``load`` and ``quality``.

``TYPED_EXPORT`` is the typed export as a subquery; the statements below build
on it. Tests compare each job with its statement.
"""

from ordercraft.sources.export import FILE_COLUMNS, TEXT_LIMITS, TYPED_COLUMNS


def _cell(c: str) -> str:
    return f"nullif({c}, '')"


def _typed(c: str) -> str:
    x = _cell(c)
    kind = TYPED_COLUMNS[c]
    if kind == "bigint":
        return f"CASE WHEN regexp_full_match({x}, '-?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END"
    if kind == "int":
        w = f"TRY_CAST({x} AS DECIMAL(38,18))"
        return (f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') AND {w} = floor({w}) "
                f"THEN TRY_CAST({w} AS INTEGER) END")
    if kind == "date":
        p = "'([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"
        iso = (f"regexp_extract({x}, {p}, 3) || '-' || lpad(regexp_extract({x}, {p}, 1), 2, '0') || '-' "
               f"|| lpad(regexp_extract({x}, {p}, 2), 2, '0')")
        return (f"CASE WHEN regexp_full_match({x}, {p}) THEN "
                f"CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE) END")
    return (f"CASE WHEN regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?') "
            f"THEN TRY_CAST({x} AS {kind.upper()}) END")


def _bad_list() -> str:
    parts = []
    for c in FILE_COLUMNS:
        if c in TYPED_COLUMNS:
            parts.append(f"CASE WHEN {_cell(c)} IS NOT NULL AND ({_typed(c)}) IS NULL THEN '{c}' END")
        elif c in TEXT_LIMITS:
            parts.append(f"CASE WHEN length({_cell(c)}) > {TEXT_LIMITS[c]} THEN '{c}' END")
    return "list_sort(list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL))"


TYPED_EXPORT = ("SELECT line_no, source_file, "
                + ", ".join(f"({_typed(c)}) AS {c}" if c in TYPED_COLUMNS else f"{_cell(c)} AS {c}"
                            for c in FILE_COLUMNS)
                + f", {_bad_list()} AS bad_columns FROM order_export")

CONFORM_EXPORT = TYPED_EXPORT


def _violation_rows() -> str:
    rows = []
    for c in ["row_id", "order_id", "order_date", "region"]:
        rows.append(f"SELECT line_no, 'not_null' rule, '{c}' column_name, NULL::VARCHAR value "
                    f"FROM order_export WHERE {_cell(c)} IS NULL")
    rows.append("SELECT line_no, 'not_null', 'customer_name', NULL FROM order_export "
                f"WHERE {_cell('customer_id')} IS NOT NULL AND {_cell('customer_name')} IS NULL")
    rows.append("SELECT line_no, 'not_null', 'product_name', NULL FROM order_export "
                f"WHERE {_cell('product_id')} IS NOT NULL AND {_cell('product_name')} IS NULL")
    for c in TYPED_COLUMNS:
        rows.append(f"SELECT line_no, 'type', '{c}', {c} FROM order_export "
                    f"WHERE {_cell(c)} IS NOT NULL AND ({_typed(c)}) IS NULL")
    for c, n in TEXT_LIMITS.items():
        rows.append(f"SELECT line_no, 'length', '{c}', {c} FROM order_export "
                    f"WHERE length({_cell(c)}) > {n}")
    domains = {"ship_mode": "'Same Day', 'First Class', 'Second Class', 'Standard Class'",
               "segment": "'Consumer', 'Corporate', 'Home Office'",
               "category": "'Furniture', 'Technology', 'Office Supplies'"}
    for c, vals in domains.items():
        rows.append(f"SELECT line_no, 'domain', '{c}', {c} FROM order_export "
                    f"WHERE {_cell(c)} IS NOT NULL AND {_cell(c)} NOT IN ({vals})")
    return "\nUNION ALL\n".join(rows)


EXPORT_VIOLATIONS = _violation_rows()

_FILE_COLS = ", ".join(FILE_COLUMNS)

DEDUPE_EXPORT_LINES = f"""
SELECT min(line_no) line_no, arg_min(source_file, line_no) source_file, {_FILE_COLS}
FROM order_export GROUP BY ALL
"""

DIM_REGIONS_FROM_EXPORT = """
WITH f AS (SELECT nullif(region, '') region_name, min(line_no) first FROM order_export
           WHERE nullif(region, '') IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY first, region_name) AS BIGINT) region_id, region_name,
  'United States' country FROM f
"""

DIM_CUSTOMERS_FROM_EXPORT = f"""
WITH r AS ({DIM_REGIONS_FROM_EXPORT}),
f AS (SELECT nullif(customer_id, '') customer_id,
        arg_min({{'n': nullif(customer_name, ''), 's': nullif(segment, ''), 'c': nullif(city, ''),
                  't': nullif(state, ''), 'p': nullif(postal_code, ''), 'r': nullif(region, '')}}, line_no) w
      FROM order_export WHERE nullif(customer_id, '') IS NOT NULL GROUP BY 1)
SELECT customer_id, w.n customer_name, w.s segment, w.c city, w.t state, w.p postal_code, r.region_id
FROM f LEFT JOIN r ON r.region_name = w.r
"""

DIM_PRODUCTS_FROM_EXPORT = """
WITH f AS (SELECT nullif(product_id, '') product_id,
             arg_min({'n': nullif(product_name, ''), 'c': nullif(category, ''),
                      's': nullif(sub_category, '')}, line_no) w
           FROM order_export WHERE nullif(product_id, '') IS NOT NULL GROUP BY 1)
SELECT product_id, w.n product_name, w.c category, w.s sub_category FROM f
"""

_FACT = ("row_id, order_id, order_date, ship_date, ship_mode, customer_id, product_id, sales, "
         "quantity, discount, profit")

FACT_LINES_FROM_EXPORT = f"""
WITH t AS ({TYPED_EXPORT}),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY line_no) k FROM t WHERE row_id IS NOT NULL)
SELECT {_FACT} FROM r WHERE k = 1
"""

_VALID_FACT = f"""
WITH bad AS (SELECT DISTINCT line_no FROM ({EXPORT_VIOLATIONS})),
t AS ({TYPED_EXPORT}),
v AS (SELECT * FROM t WHERE line_no NOT IN (SELECT line_no FROM bad)),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY line_no) k FROM v WHERE row_id IS NOT NULL)
"""

LOAD_EXPORT_WITH_QUARANTINE = _VALID_FACT + f"SELECT {_FACT} FROM r WHERE k = 1"

INSERT_IGNORE_LINES = (_VALID_FACT + f"""
SELECT {_FACT} FROM sales_orders
UNION ALL
SELECT {_FACT} FROM r WHERE k = 1 AND row_id NOT IN (SELECT row_id FROM sales_orders)
""")

EXPORT_KEY_CONFLICTS = """
WITH c AS (SELECT 'customer' key_type, nullif(customer_id, '') key_value,
             count(DISTINCT {'a': nullif(customer_name, ''), 'b': nullif(segment, ''), 'c': nullif(city, ''),
                             'd': nullif(state, ''), 'e': nullif(postal_code, ''), 'f': nullif(region, '')}) variants,
             count(*) lines, min(line_no) first_line_no
           FROM order_export WHERE nullif(customer_id, '') IS NOT NULL GROUP BY 2),
p AS (SELECT 'product' key_type, nullif(product_id, '') key_value,
             count(DISTINCT {'a': nullif(product_name, ''), 'b': nullif(category, ''),
                             'c': nullif(sub_category, '')}) variants,
             count(*) lines, min(line_no) first_line_no
           FROM order_export WHERE nullif(product_id, '') IS NOT NULL GROUP BY 2)
SELECT * FROM c WHERE variants >= 2 UNION ALL SELECT * FROM p WHERE variants >= 2
"""

_OTHER = [c for c in FILE_COLUMNS if c != "row_id"]
EXPORT_ROW_ID_CONFLICTS = f"""
WITH t AS (SELECT ({_typed('row_id')}) rid, line_no, {{{', '.join(f"'{c}': {c}" for c in _OTHER)}}} content
           FROM order_export)
SELECT rid row_id, count(DISTINCT content) variants, count(*) lines, min(line_no) first_line_no
FROM t WHERE rid IS NOT NULL GROUP BY rid HAVING count(DISTINCT content) >= 2
"""

EXPORT_BATCH_RECONCILIATION = f"""
WITH firsts AS (SELECT min(line_no) line_no FROM order_export GROUP BY {_FILE_COLS}),
bad AS (SELECT DISTINCT line_no FROM ({EXPORT_VIOLATIONS})),
t AS ({TYPED_EXPORT})
SELECT t.source_file, count(*) lines,
  count(*) FILTER (WHERE t.line_no NOT IN (SELECT line_no FROM firsts)) repeated_lines,
  count(*) FILTER (WHERE t.line_no IN (SELECT line_no FROM bad)) violating_lines,
  count(*) FILTER (WHERE t.row_id IN (SELECT row_id FROM sales_orders)) known_lines,
  count(*) FILTER (WHERE date_trunc('month', t.order_date) <
     make_date(CAST(substr(t.source_file, 8, 4) AS INTEGER), CAST(substr(t.source_file, 13, 2) AS INTEGER), 1)) late_lines
FROM t GROUP BY t.source_file
"""
