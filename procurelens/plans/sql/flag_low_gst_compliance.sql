-- uses: risk_flags
SELECT * FROM risk_flags WHERE flag = 'Low GST compliance'
