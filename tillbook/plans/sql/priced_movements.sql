-- Movements beside the rates of both their currencies on their day.
-- uses: collate_movements, gbp_rates
SELECT m.*, s.rate AS source_rate, s.quote AS source_quote, t.rate AS target_rate
FROM collate_movements m
LEFT JOIN gbp_rates s ON s.code = sourcecurrency AND s.dateday = CAST(createdat AS DATE)
LEFT JOIN gbp_rates t ON t.code = targetcurrency AND t.dateday = CAST(createdat AS DATE)
