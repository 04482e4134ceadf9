-- uses: itc_summary
SELECT vendor_id, vendor_name, total_invoices, matched_count, printf('%.1f%%', match_rate) AS match_rate,
    format('₹{}{:,}', if(COLUMNS('^itc_') < 0, '-', ''), round_even(abs(COLUMNS('^itc_')), 0)::HUGEINT)
FROM itc_summary
