-- uses: basket_members
WITH RECURSIVE baskets AS (SELECT count(DISTINCT invoice_id) AS n FROM basket_members),
occurrences AS (
    SELECT DISTINCT invoice_id, []::BIGINT[] AS items FROM basket_members
    UNION ALL
    SELECT invoice_id, list_append(o.items, m.product_id)
    FROM occurrences o
    JOIN basket_members m USING (invoice_id)
    WHERE (m.product_id <= o.items[-1]) IS NOT TRUE
    QUALIFY count(*) OVER (PARTITION BY o.items, m.product_id)
        >= (SELECT greatest(5, ceil(n / 1000)) FROM baskets)
)
SELECT
    array_to_string(items, ',') AS product_ids,
    len(items)::INT AS set_size,
    count(*) AS n_baskets,
    count(*) / (SELECT n FROM baskets) AS support
FROM occurrences
WHERE len(items) > 0
GROUP BY items
