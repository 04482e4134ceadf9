-- uses: clean_deliveries
SELECT delivery_id, promised_date, actual_date, delivery_delay_days, on_time FROM clean_deliveries
