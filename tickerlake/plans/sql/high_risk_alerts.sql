-- Ticks of 2026 in the ELEVATED or HIGH tiers, most volatile first.
WITH processed AS (
{processed_ticks}
)
SELECT ticker, date, close, volatility_7d, value_at_risk_1d, volume, volume_spike
FROM processed
WHERE year = 2026 AND risk_tier IN ('ELEVATED', 'HIGH')
ORDER BY volatility_7d DESC NULLS LAST
