"""SQL fragments shared by the expected-result statements (DuckDB dialect)."""

# Calendar day written at the start of sale_date: the text without edge white
# space must be yyyy-MM-dd alone or followed by 'T', a time and an optional
# offset; impossible days and year 0000 give NULL.
SALE_DAY_SQL = r"""(CASE WHEN regexp_full_match(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'),
      '\d{4}-\d{2}-\d{2}(T([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?(Z|[+-](0\d|1[0-8])(:?[0-5]\d)?)?)?')
       AND NOT starts_with(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), '0000')
  THEN CAST(try_strptime(substr(regexp_replace(sale_date, '^\s+|\s+$', '', 'g'), 1, 10),
                         '%Y-%m-%d') AS DATE) END)"""

# vehicle_sales with its sale_day, as a CTE.
DATED_SALES_CTE = f"dated AS (SELECT *, {SALE_DAY_SQL} AS sale_day FROM vehicle_sales)"

# Lower-cased text without edge white space.
FOLDED_CATEGORY_SQL = r"lower(regexp_replace({col}, '^\s+|\s+$', '', 'g'))"

# The current version of each sale: latest arrival, then larger price, then
# larger quantity (NULL lowest), remaining columns breaking any further tie.
LATEST_SALES_SQL = """
SELECT transaction_id, customer_id, product_category, quantity, price, sale_date,
       product_name, received_at
FROM (SELECT *, row_number() OVER (
          PARTITION BY transaction_id
          ORDER BY received_at DESC, price DESC NULLS LAST, quantity DESC NULLS LAST,
                   customer_id DESC NULLS LAST, product_category DESC NULLS LAST,
                   sale_date DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
      FROM vehicle_sales)
WHERE rn = 1
"""
