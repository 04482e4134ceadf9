-- uses: risk_flags
SELECT row_number() OVER (ORDER BY severity <> 'High', flag, vendor_id NULLS LAST) AS position, * FROM risk_flags
