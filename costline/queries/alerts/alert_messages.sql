-- uses: alert_log
SELECT alert_type, project_id, alert_date,
       if(alert_type = 'CRITICAL',
          format('CRITICAL: Project {} exceeds burn rate by {:.1f}%. Mitigation required.',
                 project_id, round_even(overrun_pct * 10, 0) / 10),
          format('WARNING: Project {} ({}) | +{:.1f}% over budget as of {} | ${:,} variance. '
                 || 'Monitoring escalated.',
                 project_id, coalesce(client, ''), round_even(overrun_pct * 10, 0) / 10,
                 alert_date, round_even(overrun_usd, 0)::BIGINT)) AS message
FROM alert_log
