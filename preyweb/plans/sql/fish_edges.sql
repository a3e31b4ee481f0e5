-- uses: resolve_predators
SELECT * FROM resolve_predators WHERE starts_with(pred_id, 'FBC:FB')
