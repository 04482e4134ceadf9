-- uses: clean_deliveries
SELECT delivery_id, quantity_ordered, quantity_delivered, fill_rate_pct FROM clean_deliveries
