-- uses: master_dataset
SELECT *,
       round_even(cumulative_actual_usd / nullif(cumulative_planned_usd, 0) * 1e4, 0) / 1e4
           AS burn_rate_pct,
       round_even((burn_rate_pct - 1) * 1e4, 0) / 1e4 + 0.0 AS overrun_pct,
       coalesce(overrun_pct > 0.10, false) AS is_critical_overrun,
       coalesce(overrun_pct > 0.05 AND overrun_pct <= 0.10, false) AS is_warning_overrun,
       round_even(cumulative_actual_usd / nullif(pct_timeline_elapsed, 0) * 100, 0) / 100
           AS projected_final_spend_usd,
       round_even((projected_final_spend_usd - total_planned_usd) * 100, 0) / 100 + 0.0
           AS projected_overrun_usd,
       CASE WHEN overrun_pct IS NOT NULL AND shipping_delay_days IS NOT NULL
            THEN round_even(greatest(0, 100 - least(60, 300 * greatest(0, overrun_pct))
                                            - least(20, 2 * shipping_delay_days)) * 10, 0) / 10
       END AS health_score
FROM master_dataset
