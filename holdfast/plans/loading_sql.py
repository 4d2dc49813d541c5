"""DuckDB reference query for upserting the weekly feed into the customer table."""

_VALUE_COLUMNS = (
    "tenure, contract, payment_method, monthly_charges, total_charges, churn"
)

REFRESHED_CUSTOMERS = f"""
SELECT customer_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM subscribers) THEN 'updated' ELSE 'inserted' END AS change_kind,
       record_id, make_timestamp(epoch_us(observed_at)) AS observed_at, {_VALUE_COLUMNS}
FROM weekly_feed f WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY f.observed_at DESC, record_id DESC) = 1
UNION ALL
SELECT customer_id, 'kept', NULL, NULL, {_VALUE_COLUMNS} FROM subscribers ANTI JOIN weekly_feed USING (customer_id)
"""
