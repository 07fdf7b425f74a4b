-- uses: burn_metrics
SELECT *, 'CRITICAL' AS alert_type FROM burn_metrics WHERE is_critical_overrun
UNION ALL
SELECT *, 'WARNING' FROM burn_metrics WHERE is_warning_overrun
