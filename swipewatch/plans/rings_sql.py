"""DuckDB reference queries for the jobs in `rings`."""

from swipewatch.plans.common_sql import IS_ALERT, count_if

_CUSTOMER_DEVICE_PAIRS = """
    SELECT DISTINCT customer_id, device_id FROM card_transactions
    WHERE customer_id IS NOT NULL AND device_id <> ''"""

DEVICE_SHARING_GROUPS = f"""
WITH RECURSIVE uses AS ({_CUSTOMER_DEVICE_PAIRS}),
customers AS (
    SELECT customer_id, {count_if(IS_ALERT)} AS alerts
    FROM card_transactions WHERE customer_id IS NOT NULL GROUP BY customer_id
),
named(customer_id, group_id) USING KEY (customer_id) AS (
    SELECT customer_id, customer_id FROM customers
    UNION ALL
    SELECT customer_id, min(offered)
    FROM (
        SELECT device_id, min(group_id) AS offered
        FROM named JOIN uses USING (customer_id) GROUP BY device_id
    )
    JOIN uses USING (device_id) JOIN recurring.named AS known USING (customer_id)
    WHERE offered < known.group_id GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
    CAST(sum(alerts) OVER members AS BIGINT) AS group_alerts
FROM named JOIN customers USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
"""

FRAUD_LINK_DISTANCE = f"""
WITH RECURSIVE uses AS ({_CUSTOMER_DEVICE_PAIRS}),
reached(customer_id, hops, nearest_source) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, 0, customer_id FROM card_transactions
    WHERE customer_id IS NOT NULL AND is_fraud AND amount > 5000
    UNION ALL
    SELECT customer_id, min(hops) + 1, min(nearest_source)
    FROM (
        SELECT device_id, min(hops) AS hops, min(nearest_source) AS nearest_source
        FROM reached JOIN uses USING (customer_id) GROUP BY device_id
    )
    JOIN uses USING (device_id) ANTI JOIN recurring.reached USING (customer_id)
    GROUP BY customer_id
)
SELECT customer_id, hops, nearest_source
FROM (SELECT DISTINCT customer_id FROM card_transactions WHERE customer_id IS NOT NULL)
LEFT JOIN reached USING (customer_id)
"""
