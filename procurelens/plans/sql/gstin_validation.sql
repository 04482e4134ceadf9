-- uses: clean_vendors
SELECT vendor_id, gstin, gstin_valid FROM clean_vendors
