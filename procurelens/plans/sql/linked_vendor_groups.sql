-- uses: clean_vendors, spend_by_vendor
WITH RECURSIVE traits AS (
    SELECT vendor_id, unnest([
        if(gstin_valid, gstin[3:12], NULL),
        if(contains(contact_email, '@'),
           translate(trim(contact_email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), NULL)
    ]) AS trait
    FROM clean_vendors
    WHERE vendor_id IS NOT NULL
), reach AS (
    SELECT vendor_id, vendor_id AS reached FROM traits
    UNION
    SELECT reach.vendor_id, other.vendor_id
    FROM reach JOIN traits own ON own.vendor_id = reached JOIN traits other USING (trait)
)
SELECT vendor_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    coalesce(sum(amount) OVER (PARTITION BY group_id), 0)::DOUBLE AS group_spend
FROM (SELECT vendor_id, min(reached) AS group_id FROM reach GROUP BY vendor_id)
LEFT JOIN spend_by_vendor USING (vendor_id)
