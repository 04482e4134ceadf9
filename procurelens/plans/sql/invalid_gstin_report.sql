-- uses: clean_vendors
SELECT vendor_id, vendor_name, gstin, count(*) OVER () AS invalid_count FROM clean_vendors WHERE NOT gstin_valid
