-- uses: risk_flags
SELECT * FROM risk_flags WHERE flag = 'Poor delivery performance'
